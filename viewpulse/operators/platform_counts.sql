-- Members per list and pc = all - ps4 - xbox.
WITH lines AS (
  SELECT split_part(file_name, '_', 1) AS platform,
         regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS trimmed
  FROM id_lists
), members AS (
  SELECT platform FROM lines
  WHERE regexp_full_match(trimmed, '[0-9]+') AND try_cast(trimmed AS BIGINT) IS NOT NULL
), counts AS (
  SELECT count(*) FILTER (WHERE platform = 'all') AS all_broadcaster,
         count(*) FILTER (WHERE platform = 'ps4') AS ps4_broadcaster,
         count(*) FILTER (WHERE platform = 'xbox') AS xbox_broadcaster
  FROM members
)
SELECT *, all_broadcaster - ps4_broadcaster - xbox_broadcaster AS pc_broadcaster FROM counts
