-- (stream, game) pairs by mean viewers over the 24 hours ending at the newest crawl.
WITH pairs AS (
  SELECT stream_id, game_name, CAST(sum(current_view) AS BIGINT) AS sum_view, count(*) AS n_snapshots
  FROM archive
  WHERE crawl_time BETWEEN (SELECT max(crawl_time) FROM archive) - INTERVAL 24 HOUR
                       AND (SELECT max(crawl_time) FROM archive)
  GROUP BY stream_id, game_name
), means AS (
  SELECT *, CAST(sum_view AS DOUBLE) / n_snapshots AS average FROM pairs
)
SELECT stream_id, game_name, sum_view, n_snapshots, average,
       row_number() OVER (ORDER BY average DESC NULLS LAST, stream_id ASC NULLS LAST,
                                   game_name ASC NULLS LAST) AS rank
FROM means
