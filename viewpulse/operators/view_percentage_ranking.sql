-- Streams of the newest crawl by viewers per follower.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
WITH rows AS (
  SELECT stream_id, game_name, current_view, broadcaster_id, broadcaster_name, follower_number,
         CAST(current_view AS DOUBLE) / nullif(follower_number, 0) AS view_percentage, crawl_time
  FROM archive
  WHERE crawl_time = (SELECT max(crawl_time) FROM archive)
)
SELECT *, row_number() OVER (ORDER BY view_percentage DESC NULLS LAST, stream_id ASC NULLS LAST,
          game_name ASC NULLS LAST, current_view ASC NULLS LAST, broadcaster_id ASC NULLS LAST,
          broadcaster_name ASC NULLS LAST, follower_number ASC NULLS LAST) AS rank
FROM rows
) AS result
