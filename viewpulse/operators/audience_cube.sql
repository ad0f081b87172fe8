-- Snapshots and viewers by every subset of month, game, language and partner status.
WITH snapshots AS (
  SELECT strftime(timezone('UTC', crawl_time), '%Y-%m') AS crawl_month, game_name, language, partner_status, current_view FROM archive
)
SELECT concat_ws(',', CASE WHEN grouping(crawl_month) = 0 THEN 'crawl_month' END, CASE WHEN grouping(game_name) = 0 THEN 'game_name' END,
                 CASE WHEN grouping(language) = 0 THEN 'language' END, CASE WHEN grouping(partner_status) = 0 THEN 'partner_status' END) AS level,
       crawl_month, game_name, language, partner_status, count(*) AS n_snapshots, CAST(sum(current_view) AS BIGINT) AS sum_view
FROM snapshots GROUP BY CUBE (crawl_month, game_name, language, partner_status) HAVING count(*) > 0
