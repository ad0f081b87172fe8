-- The view feed of every archive row.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', stream_created_time) AS stream_created_time, timezone('UTC', crawl_time) AS crawl_time) FROM (
SELECT stream_id, game_name, current_view, stream_created_time, crawl_time FROM archive
) AS result
