-- Each reading with the same broadcaster's reading nearest to 24 hours before it, at most 2 hours off.
WITH readings AS (
  SELECT broadcaster_id, timezone('UTC', crawl_time) AS crawl_time, max(current_view) AS viewers
  FROM archive GROUP BY ALL HAVING max(current_view) IS NOT NULL
), near AS (
  SELECT r.broadcaster_id, r.crawl_time, b.crawl_time AS time_before, b.viewers AS viewers_before,
         row_number() OVER (PARTITION BY r.broadcaster_id, r.crawl_time
                            ORDER BY abs(epoch_us(b.crawl_time) - epoch_us(r.crawl_time - INTERVAL 24 HOUR)), b.crawl_time) AS n
  FROM readings r JOIN readings b ON b.broadcaster_id = r.broadcaster_id
   AND b.crawl_time BETWEEN r.crawl_time - INTERVAL 26 HOUR AND r.crawl_time - INTERVAL 22 HOUR
)
SELECT r.*, n.time_before, n.viewers_before
FROM readings r LEFT JOIN near n ON n.broadcaster_id = r.broadcaster_id AND n.crawl_time = r.crawl_time AND n.n = 1
