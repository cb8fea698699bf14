SELECT player_id, game_id, player_name, game_date, points, rebounds, assists,
       avg(points) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_10_avg,
       avg(points) OVER (PARTITION BY player_id) AS season_avg
FROM joined
