-- Streams that each crawl saw, and streams seen before and after it but not in it.
WITH seen AS (SELECT DISTINCT stream_id, timezone('UTC', crawl_time) AS crawl_time FROM archive),
lives AS (SELECT stream_id, min(crawl_time) AS first, max(crawl_time) AS last FROM seen GROUP BY ALL),
crawls AS (SELECT crawl_time, count(*) AS n_seen FROM seen GROUP BY ALL),
live AS (
  SELECT c.crawl_time, count(*) AS n FROM crawls c JOIN lives l ON l.first < c.crawl_time AND l.last > c.crawl_time
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.stream_id = l.stream_id AND s.crawl_time = c.crawl_time) GROUP BY ALL
)
SELECT c.crawl_time, n_seen, coalesce(n, 0) AS n_missed, n_seen / (n_seen + coalesce(n, 0)) AS completeness
FROM crawls c LEFT JOIN live USING (crawl_time)
