-- Streams by viewers per follower at every crawl.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
WITH rows AS (
  SELECT crawl_time, stream_id, game_name, current_view, broadcaster_id, broadcaster_name, follower_number,
         CAST(current_view AS DOUBLE) / nullif(follower_number, 0) AS view_percentage
  FROM archive
)
SELECT crawl_time,
       row_number() OVER (PARTITION BY crawl_time ORDER BY view_percentage DESC NULLS LAST,
          stream_id ASC NULLS LAST, game_name ASC NULLS LAST, current_view ASC NULLS LAST,
          broadcaster_id ASC NULLS LAST, broadcaster_name ASC NULLS LAST,
          follower_number ASC NULLS LAST) AS rank,
       stream_id, game_name, current_view, broadcaster_id, broadcaster_name, follower_number, view_percentage
FROM rows
) AS result
