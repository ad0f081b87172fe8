-- Peak concurrent viewers per (broadcaster id, name, game) over the whole archive.
SELECT broadcaster_id, broadcaster_name, game_name, max(current_view) AS peak_view
FROM archive
GROUP BY broadcaster_id, broadcaster_name, game_name
ORDER BY peak_view DESC NULLS LAST, broadcaster_id ASC NULLS LAST, broadcaster_name ASC NULLS LAST,
         game_name ASC NULLS LAST
