-- Rows of the 7 earliest distinct crawls.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', stream_created_time) AS stream_created_time, timezone('UTC', broadcaster_created_time) AS broadcaster_created_time, timezone('UTC', crawl_time) AS crawl_time) FROM (
SELECT * FROM archive
WHERE crawl_time IN (SELECT DISTINCT crawl_time FROM archive ORDER BY crawl_time LIMIT 7)
) AS result
