SELECT CAST(row_number() OVER (ORDER BY exact_diff ASC NULLS LAST, player_name) AS INTEGER) AS rank,
       player_name, back_to_back_games, avg_points_back_to_back, avg_points_with_rest
FROM rounded
WHERE back_to_back_games >= 10
ORDER BY rank
LIMIT 10
