-- Rows of the archive and members of each platform list.
WITH lines AS (
  SELECT split_part(file_name, '_', 1) AS platform,
         regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS trimmed
  FROM id_lists
), members AS (
  SELECT platform FROM lines
  WHERE regexp_full_match(trimmed, '[0-9]+') AND try_cast(trimmed AS BIGINT) IS NOT NULL
)
SELECT 'archive' AS table_name, count(*) AS n_rows FROM archive
UNION ALL SELECT 'all', count(*) FILTER (WHERE platform = 'all') FROM members
UNION ALL SELECT 'ps4', count(*) FILTER (WHERE platform = 'ps4') FROM members
UNION ALL SELECT 'xbox', count(*) FILTER (WHERE platform = 'xbox') FROM members
