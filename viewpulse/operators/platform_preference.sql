-- PS4, Xbox and PC ranked by broadcaster count.
WITH lines AS (
  SELECT split_part(file_name, '_', 1) AS platform,
         regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS trimmed
  FROM id_lists
), members AS (
  SELECT platform FROM lines
  WHERE regexp_full_match(trimmed, '[0-9]+') AND try_cast(trimmed AS BIGINT) IS NOT NULL
), counts AS (
  SELECT 'ps4' AS platform, count(*) FILTER (WHERE platform = 'ps4') AS n_broadcasters FROM members
  UNION ALL SELECT 'xbox', count(*) FILTER (WHERE platform = 'xbox') FROM members
  UNION ALL SELECT 'pc', count(*) FILTER (WHERE platform = 'all') - count(*) FILTER (WHERE platform = 'ps4')
                         - count(*) FILTER (WHERE platform = 'xbox') FROM members
)
SELECT platform, n_broadcasters, row_number() OVER (ORDER BY n_broadcasters DESC, platform) AS rank FROM counts
