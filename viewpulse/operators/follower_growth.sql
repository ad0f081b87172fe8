-- Followers gained by each broadcaster in each month, ranked within the month.
WITH readings AS (
  SELECT broadcaster_id, crawl_time, strftime(timezone('UTC', crawl_time), '%Y-%m') AS crawl_month,
         max(follower_number) AS followers
  FROM archive WHERE follower_number IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT *, lag(followers) OVER (PARTITION BY broadcaster_id ORDER BY crawl_time) AS earlier FROM readings
), months AS (
  SELECT crawl_month, broadcaster_id, arg_min(coalesce(earlier, followers), crawl_time) AS followers_start,
         arg_max(followers, crawl_time) AS followers_end
  FROM placed GROUP BY ALL
)
SELECT *, followers_end - followers_start AS gained,
       row_number() OVER (PARTITION BY crawl_month ORDER BY followers_end - followers_start DESC, broadcaster_id) AS rank
FROM months
