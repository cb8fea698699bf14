SELECT DISTINCT player_name FROM players WHERE player_name IS NOT NULL
