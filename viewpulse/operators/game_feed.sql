-- The game feed of every archive row.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
SELECT game_name, crawl_time FROM archive
) AS result
