-- Runs of crawls under one name, and the other channels that held the name meanwhile.
WITH streams AS (
  SELECT broadcaster_id, timezone('UTC', crawl_time) AS crawl_time, min(broadcaster_name) AS name, max(current_view) AS viewers
  FROM archive GROUP BY broadcaster_id, crawl_time, stream_id
), crawls AS (
  SELECT broadcaster_id, crawl_time, min(name) AS name, sum(viewers) AS viewers FROM streams GROUP BY ALL
), named AS (
  SELECT * REPLACE (last_value(name IGNORE NULLS) OVER (PARTITION BY broadcaster_id ORDER BY crawl_time) AS name) FROM crawls
), starts AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w AS starts FROM named WINDOW w AS (PARTITION BY broadcaster_id ORDER BY crawl_time)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY broadcaster_id ORDER BY crawl_time) AS run FROM starts
), runs AS (
  SELECT broadcaster_id, name AS broadcaster_name, min(crawl_time) AS held_from,
         lead(min(crawl_time)) OVER (PARTITION BY broadcaster_id ORDER BY run) AS held_to,
         CAST(sum(viewers) AS BIGINT) AS sum_view, CAST(sum(sum(viewers)) OVER (PARTITION BY broadcaster_id) AS BIGINT) AS channel_view
  FROM numbered GROUP BY broadcaster_id, run, name
)
SELECT r.*, (SELECT count(DISTINCT o.broadcaster_id) FROM runs o
             WHERE o.broadcaster_name = r.broadcaster_name AND o.broadcaster_id <> r.broadcaster_id
               AND o.held_from < coalesce(r.held_to, 'infinity') AND r.held_from < coalesce(o.held_to, 'infinity')) AS n_others
FROM runs r
