-- The ten channels whose crawls are spread over games most like each channel's own.
WITH mixes AS (
  SELECT broadcaster_id, game_name, count(DISTINCT crawl_time) AS n FROM archive WHERE game_name IS NOT NULL GROUP BY ALL
),
sizes AS (SELECT broadcaster_id, sum(n * n)::DOUBLE AS squares FROM mixes GROUP BY ALL),
pairs AS (
  SELECT a.broadcaster_id, b.broadcaster_id AS similar_id, sum(a.n * b.n)::DOUBLE AS dot
  FROM mixes a JOIN mixes b ON a.game_name = b.game_name AND a.broadcaster_id <> b.broadcaster_id GROUP BY ALL
),
compared AS (
  SELECT p.broadcaster_id, similar_id, round(dot / sqrt(a.squares * b.squares), 9) AS similarity
  FROM pairs p JOIN sizes a ON a.broadcaster_id = p.broadcaster_id JOIN sizes b ON b.broadcaster_id = similar_id
)
SELECT broadcaster_id, row_number() OVER (PARTITION BY broadcaster_id ORDER BY similarity DESC, similar_id) AS rank, similar_id, similarity
FROM compared QUALIFY rank <= 10
