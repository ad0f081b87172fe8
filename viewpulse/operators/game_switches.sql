-- Switches between games within a stream, with viewers before and after.
WITH seen AS (
  SELECT stream_id, crawl_time, min(game_name) AS game, max(current_view) AS viewers
  FROM archive GROUP BY ALL HAVING min(game_name) IS NOT NULL
), steps AS (
  SELECT lag(game) OVER w AS from_game, game AS to_game, lag(viewers) OVER w AS before, viewers AS after
  FROM seen WINDOW w AS (PARTITION BY stream_id ORDER BY crawl_time)
)
SELECT from_game, to_game, count(*) AS n_switches,
       CAST(sum(before) FILTER (after IS NOT NULL) AS BIGINT) AS view_before,
       CAST(sum(after) FILTER (before IS NOT NULL) AS BIGINT) AS view_after
FROM steps WHERE from_game <> to_game GROUP BY ALL
