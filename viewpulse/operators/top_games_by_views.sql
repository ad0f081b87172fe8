-- The 25 games with the greatest viewer sum.
SELECT game_name, CAST(sum(current_view) AS BIGINT) AS sum_view FROM archive
GROUP BY game_name ORDER BY sum_view DESC NULLS LAST, game_name ASC NULLS LAST LIMIT 25
