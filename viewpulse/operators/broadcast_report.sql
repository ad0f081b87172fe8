-- Every broadcast over its whole life: times, audience, and games by first appearance.
WITH seen AS (
  SELECT stream_id, broadcaster_id, crawl_time, max(current_view) AS viewers, min(stream_created_time) AS started
  FROM archive GROUP BY ALL
), lives AS (
  SELECT stream_id, broadcaster_id, min(started) AS started, min(crawl_time) AS first_crawl,
         max(crawl_time) AS last_crawl, count(*) AS n_crawls, max(viewers) AS peak_view, sum(viewers) AS total
  FROM seen GROUP BY ALL
), peaks AS (
  SELECT s.stream_id, s.broadcaster_id, min(s.crawl_time) AS peak_time
  FROM seen s JOIN lives l ON s.stream_id = l.stream_id AND s.broadcaster_id = l.broadcaster_id AND s.viewers = l.peak_view
  GROUP BY ALL
), firsts AS (
  SELECT stream_id, broadcaster_id, game_name, min(crawl_time) AS since
  FROM archive WHERE game_name IS NOT NULL GROUP BY ALL
), played AS (
  SELECT stream_id, broadcaster_id, list(game_name ORDER BY since, game_name) AS games FROM firsts GROUP BY ALL
)
SELECT stream_id, broadcaster_id, timezone('UTC', started) AS started, timezone('UTC', first_crawl) AS first_crawl,
       timezone('UTC', last_crawl) AS last_crawl, n_crawls, peak_view, timezone('UTC', peak_time) AS peak_time,
       CAST(total AS DOUBLE) / n_crawls AS mean_view, coalesce(games, []) AS games
FROM lives LEFT JOIN peaks USING (stream_id, broadcaster_id) LEFT JOIN played USING (stream_id, broadcaster_id)
