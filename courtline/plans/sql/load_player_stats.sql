SELECT game_id, player_id, minutes_played, points, rebounds, assists, steals, blocks, turnovers, plus_minus FROM player_game_stats
