-- The three archive leaderboards, top 25 each.
WITH boards AS (
  SELECT 'games_by_snapshots' AS board, game_name AS name, count(*) AS value FROM archive GROUP BY game_name
  UNION ALL
  SELECT 'games_by_views', game_name, CAST(sum(current_view) AS BIGINT) FROM archive GROUP BY game_name
  UNION ALL
  SELECT 'broadcasters_by_views', broadcaster_name, CAST(sum(current_view) AS BIGINT) FROM archive
  GROUP BY broadcaster_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY board ORDER BY value DESC NULLS LAST, name ASC NULLS LAST) AS rank
  FROM boards
)
SELECT board, rank, name, value FROM ranked WHERE rank <= 25
