-- Games, player-game rows and mean points per season, from :first_season on.
SELECT g.season,
       count(DISTINCT g.game_id) AS games,
       count(*) AS player_rows,
       avg(s.points) AS avg_points
FROM player_game_stats s
JOIN games g ON g.game_id = s.game_id
WHERE g.season >= :first_season
GROUP BY g.season
ORDER BY g.season;
