-- The newest crawl time.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
SELECT max(crawl_time) AS crawl_time FROM archive
) AS result
