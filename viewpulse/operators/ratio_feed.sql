-- The ratio feed of every archive row, with viewers per follower.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
SELECT stream_id, game_name, current_view, broadcaster_id, broadcaster_name, follower_number,
       CAST(current_view AS DOUBLE) / nullif(follower_number, 0) AS view_percentage, crawl_time
FROM archive
) AS result
