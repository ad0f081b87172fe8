-- Members of the platform lists: one row per line that is a non-negative integer after trimming.
WITH lines AS (
  SELECT split_part(file_name, '_', 1) AS platform,
         regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS trimmed
  FROM id_lists
)
SELECT platform, CAST(trimmed AS BIGINT) AS broadcaster_id
FROM lines
WHERE regexp_full_match(trimmed, '[0-9]+') AND try_cast(trimmed AS BIGINT) IS NOT NULL
