-- The 25 games with the most snapshot rows.
SELECT game_name, count(*) AS n_snapshots FROM archive
GROUP BY game_name ORDER BY n_snapshots DESC, game_name ASC NULLS LAST LIMIT 25
