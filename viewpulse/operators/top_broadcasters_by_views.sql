-- The 25 broadcaster names with the greatest viewer sum.
SELECT broadcaster_name, CAST(sum(current_view) AS BIGINT) AS sum_view FROM archive
GROUP BY broadcaster_name ORDER BY sum_view DESC NULLS LAST, broadcaster_name ASC NULLS LAST LIMIT 25
