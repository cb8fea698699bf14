SELECT player_id, player_name, team_id, position, height, weight, birth_date FROM roster_players
