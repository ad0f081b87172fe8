-- Each broadcaster's games ranked by the broadcaster's peak viewers in them.
WITH peaks AS (
  SELECT broadcaster_id, broadcaster_name, game_name, max(current_view) AS peak_view
  FROM archive GROUP BY broadcaster_id, broadcaster_name, game_name
)
SELECT *, row_number() OVER (PARTITION BY broadcaster_id ORDER BY peak_view DESC NULLS LAST,
          game_name ASC NULLS LAST, broadcaster_name ASC NULLS LAST) AS rank
FROM peaks
