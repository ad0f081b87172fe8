-- The four rankings at the newest crawl, tagged by ranking, in one flat layout.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
WITH newest AS (SELECT max(crawl_time) AS t FROM archive),
latest AS (SELECT * FROM archive WHERE crawl_time = (SELECT t FROM newest)),
pairs AS (
  SELECT stream_id, game_name, CAST(sum(current_view) AS BIGINT) AS sum_view, count(*) AS n_snapshots
  FROM archive
  WHERE crawl_time BETWEEN (SELECT t FROM newest) - INTERVAL 24 HOUR AND (SELECT t FROM newest)
  GROUP BY stream_id, game_name
), means AS (
  SELECT *, CAST(sum_view AS DOUBLE) / n_snapshots AS average FROM pairs
), games AS (
  SELECT game_name, count(*) AS n_streams FROM latest GROUP BY game_name
), ratios AS (
  SELECT stream_id, game_name, current_view, broadcaster_id, broadcaster_name, follower_number,
         CAST(current_view AS DOUBLE) / nullif(follower_number, 0) AS view_percentage
  FROM latest
)
SELECT 'current_view' AS ranking, (SELECT t FROM newest) AS crawl_time,
       row_number() OVER (ORDER BY current_view DESC NULLS LAST, stream_id ASC NULLS LAST,
                          game_name ASC NULLS LAST) AS rank,
       stream_id, game_name, current_view, CAST(NULL AS BIGINT) AS sum_view,
       CAST(NULL AS BIGINT) AS n_snapshots, CAST(NULL AS DOUBLE) AS average, CAST(NULL AS BIGINT) AS n_streams,
       CAST(NULL AS BIGINT) AS broadcaster_id, CAST(NULL AS VARCHAR) AS broadcaster_name,
       CAST(NULL AS BIGINT) AS follower_number, CAST(NULL AS DOUBLE) AS view_percentage
FROM latest
UNION ALL
SELECT 'mean_view', (SELECT t FROM newest),
       row_number() OVER (ORDER BY average DESC NULLS LAST, stream_id ASC NULLS LAST, game_name ASC NULLS LAST),
       stream_id, game_name, NULL, sum_view, n_snapshots, average, NULL, NULL, NULL, NULL, NULL
FROM means
UNION ALL
SELECT 'trending_games', (SELECT t FROM newest),
       row_number() OVER (ORDER BY n_streams DESC, game_name ASC NULLS LAST),
       NULL, game_name, NULL, NULL, NULL, NULL, n_streams, NULL, NULL, NULL, NULL
FROM games
UNION ALL
SELECT 'view_percentage', (SELECT t FROM newest),
       row_number() OVER (ORDER BY view_percentage DESC NULLS LAST, stream_id ASC NULLS LAST,
          game_name ASC NULLS LAST, current_view ASC NULLS LAST, broadcaster_id ASC NULLS LAST,
          broadcaster_name ASC NULLS LAST, follower_number ASC NULLS LAST),
       stream_id, game_name, current_view, NULL, NULL, NULL, NULL, broadcaster_id, broadcaster_name,
       follower_number, view_percentage
FROM ratios
) AS result
