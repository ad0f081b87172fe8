-- Viewer sums of the broadcasters on each platform; PC is on 'all' and on neither console list.
WITH ids AS (
  SELECT DISTINCT split_part(file_name, '_', 1) AS list, TRY_CAST(trim(line, E' \t\r') AS BIGINT) AS id
  FROM id_lists WHERE regexp_full_match(trim(line, E' \t\r'), '[0-9]+')
), covered AS (
  SELECT list AS platform, id FROM ids WHERE list IN ('ps4', 'xbox')
  UNION ALL
  SELECT 'pc', id FROM ids WHERE list = 'all' AND id NOT IN (SELECT id FROM ids WHERE list IN ('ps4', 'xbox') AND id IS NOT NULL)
), sums AS (
  SELECT p.platform, CAST(coalesce(sum(a.current_view), 0) AS BIGINT) AS sum_view
  FROM (VALUES ('ps4'), ('xbox'), ('pc')) p(platform)
  LEFT JOIN covered c ON c.platform = p.platform LEFT JOIN archive a ON a.broadcaster_id = c.id
  GROUP BY p.platform
)
SELECT platform, sum_view, row_number() OVER (ORDER BY sum_view DESC, platform) AS rank FROM sums
