-- Per UTC calendar month, the 25 games with the most snapshot rows.
WITH totals AS (
  SELECT strftime(timezone('UTC', crawl_time), '%Y-%m') AS crawl_month, game_name, count(*) AS n_snapshots
  FROM archive GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_month ORDER BY n_snapshots DESC NULLS LAST,
            game_name ASC NULLS LAST) AS rank FROM totals
)
SELECT crawl_month, game_name, n_snapshots, rank FROM ranked WHERE rank <= 25
