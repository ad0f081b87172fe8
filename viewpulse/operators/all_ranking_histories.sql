-- The four ranking histories tagged by ranking, in one flat layout (absent columns null).
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
WITH anchors AS (SELECT DISTINCT crawl_time AS anchor FROM archive),
pairs AS (
  SELECT a.anchor AS crawl_time, s.stream_id, s.game_name,
         CAST(sum(s.current_view) AS BIGINT) AS sum_view, count(*) AS n_snapshots
  FROM anchors a JOIN archive s ON s.crawl_time BETWEEN a.anchor - INTERVAL 24 HOUR AND a.anchor
  GROUP BY a.anchor, s.stream_id, s.game_name
), means AS (
  SELECT *, CAST(sum_view AS DOUBLE) / n_snapshots AS average FROM pairs
), games AS (
  SELECT crawl_time, game_name, count(*) AS n_streams FROM archive GROUP BY crawl_time, game_name
), ratios AS (
  SELECT crawl_time, stream_id, game_name, current_view, broadcaster_id, broadcaster_name, follower_number,
         CAST(current_view AS DOUBLE) / nullif(follower_number, 0) AS view_percentage
  FROM archive
)
SELECT 'current_view' AS ranking, crawl_time,
       row_number() OVER (PARTITION BY crawl_time ORDER BY current_view DESC NULLS LAST,
                          stream_id ASC NULLS LAST, game_name ASC NULLS LAST) AS rank,
       stream_id, game_name, current_view, CAST(NULL AS BIGINT) AS sum_view,
       CAST(NULL AS BIGINT) AS n_snapshots, CAST(NULL AS DOUBLE) AS average, CAST(NULL AS BIGINT) AS n_streams,
       CAST(NULL AS BIGINT) AS broadcaster_id, CAST(NULL AS VARCHAR) AS broadcaster_name,
       CAST(NULL AS BIGINT) AS follower_number, CAST(NULL AS DOUBLE) AS view_percentage
FROM archive
UNION ALL
SELECT 'mean_view', crawl_time,
       row_number() OVER (PARTITION BY crawl_time ORDER BY average DESC NULLS LAST,
                          stream_id ASC NULLS LAST, game_name ASC NULLS LAST),
       stream_id, game_name, NULL, sum_view, n_snapshots, average, NULL, NULL, NULL, NULL, NULL
FROM means
UNION ALL
SELECT 'trending_games', crawl_time,
       row_number() OVER (PARTITION BY crawl_time ORDER BY n_streams DESC, game_name ASC NULLS LAST),
       NULL, game_name, NULL, NULL, NULL, NULL, n_streams, NULL, NULL, NULL, NULL
FROM games
UNION ALL
SELECT 'view_percentage', crawl_time,
       row_number() OVER (PARTITION BY crawl_time ORDER BY view_percentage DESC NULLS LAST,
          stream_id ASC NULLS LAST, game_name ASC NULLS LAST, current_view ASC NULLS LAST,
          broadcaster_id ASC NULLS LAST, broadcaster_name ASC NULLS LAST, follower_number ASC NULLS LAST),
       stream_id, game_name, current_view, NULL, NULL, NULL, NULL, broadcaster_id, broadcaster_name,
       follower_number, view_percentage
FROM ratios
) AS result
