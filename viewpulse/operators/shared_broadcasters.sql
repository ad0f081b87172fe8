-- Pairs of games with broadcasters who play both.
WITH plays AS (SELECT DISTINCT broadcaster_id, game_name FROM archive WHERE game_name IS NOT NULL),
players AS (SELECT game_name, count(*) AS n FROM plays GROUP BY ALL),
pairs AS (
  SELECT a.game_name AS game_a, b.game_name AS game_b, count(*) AS n_shared
  FROM plays a JOIN plays b ON a.broadcaster_id = b.broadcaster_id AND a.game_name < b.game_name GROUP BY ALL
)
SELECT game_a, game_b, n_shared, a.n + b.n - n_shared AS n_either, n_shared / (a.n + b.n - n_shared) AS share
FROM pairs JOIN players a ON a.game_name = game_a JOIN players b ON b.game_name = game_b
