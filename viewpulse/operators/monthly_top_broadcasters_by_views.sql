-- Per UTC calendar month, the 25 broadcaster names with the greatest viewer sum.
WITH totals AS (
  SELECT strftime(timezone('UTC', crawl_time), '%Y-%m') AS crawl_month, broadcaster_name,
         CAST(sum(current_view) AS BIGINT) AS sum_view
  FROM archive GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_month ORDER BY sum_view DESC NULLS LAST,
            broadcaster_name ASC NULLS LAST) AS rank FROM totals
)
SELECT crawl_month, broadcaster_name, sum_view, rank FROM ranked WHERE rank <= 25
