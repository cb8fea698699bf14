SELECT game_id, team_id, points, rebounds, assists, turnovers, field_goal_pct, three_point_pct FROM team_game_stats
