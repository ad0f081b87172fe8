-- Games of each hour against the median of the same hour of earlier weeks.
WITH streams AS (
  SELECT game_name, crawl_time, coalesce(max(current_view), 0) AS viewers FROM archive GROUP BY stream_id, crawl_time, game_name
), crawls AS (
  SELECT game_name, timezone('UTC', crawl_time) AS crawl_time, sum(viewers) AS viewers FROM streams GROUP BY ALL
), hourly AS (
  SELECT game_name, date_trunc('hour', crawl_time) AS hour, max(viewers) AS audience FROM crawls GROUP BY ALL
), past AS (
  SELECT h.*, coalesce(p.audience, 0) AS past
  FROM hourly h JOIN (SELECT DISTINCT hour FROM hourly) o ON o.hour < h.hour AND epoch(h.hour - o.hour) % 604800 = 0
  LEFT JOIN hourly p ON p.hour = o.hour AND p.game_name IS NOT DISTINCT FROM h.game_name
), level AS (
  SELECT *, median(past) OVER (PARTITION BY hour, game_name) AS usual FROM past
), spreads AS (
  SELECT hour, game_name, any_value(audience) AS audience, any_value(usual) AS usual, median(abs(past - usual)) AS spread FROM level GROUP BY hour, game_name
), rises AS (
  SELECT *, (audience - usual) / (usual + spread + 1) AS rise FROM spreads
)
SELECT hour, game_name, CAST(audience AS BIGINT) AS audience, usual, spread, rise,
       row_number() OVER (PARTITION BY hour ORDER BY rise DESC, game_name ASC NULLS LAST) AS rank
FROM rises
