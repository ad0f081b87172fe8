-- The current-viewer ranking at every crawl.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
SELECT crawl_time,
       row_number() OVER (PARTITION BY crawl_time ORDER BY current_view DESC NULLS LAST,
                          stream_id ASC NULLS LAST, game_name ASC NULLS LAST) AS rank,
       stream_id, game_name, current_view
FROM archive
) AS result
