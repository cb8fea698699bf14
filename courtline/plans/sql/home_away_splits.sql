SELECT CAST(row_number() OVER (ORDER BY exact_diff DESC NULLS FIRST, player_name) AS INTEGER) AS rank,
       player_name, total_games, avg_points_home, avg_points_away, home_games, away_games
FROM rounded
WHERE total_games >= 50
ORDER BY rank
LIMIT 10
