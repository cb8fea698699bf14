SELECT player_name, total_games, avg_points_home, avg_points_away, home_games, away_games, home_away_diff
FROM rounded
