SELECT player_name, back_to_back_games, rested_games, avg_points_back_to_back, avg_points_with_rest, rest_diff
FROM rounded
