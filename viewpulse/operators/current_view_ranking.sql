-- Streams of the newest crawl by current viewers, ranked 1..n.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
SELECT stream_id, game_name, current_view, crawl_time,
       row_number() OVER (ORDER BY current_view DESC NULLS LAST, stream_id ASC NULLS LAST,
                                   game_name ASC NULLS LAST) AS rank
FROM archive
WHERE crawl_time = (SELECT max(crawl_time) FROM archive)
) AS result
