-- Games by number of live streams at every crawl.
-- Times are returned as UTC without a zone, as Spark returns them.
SELECT * REPLACE (timezone('UTC', crawl_time) AS crawl_time) FROM (
WITH counts AS (
  SELECT crawl_time, game_name, count(*) AS n_streams FROM archive GROUP BY crawl_time, game_name
)
SELECT crawl_time, game_name, n_streams,
       row_number() OVER (PARTITION BY crawl_time ORDER BY n_streams DESC, game_name ASC NULLS LAST) AS rank
FROM counts
) AS result
