, members AS (SELECT DISTINCT season, team_id, player_id FROM lines),
split AS (
    SELECT l.season, l.team_id, l.player_id, m.player_id AS teammate_id, l.points,
           EXISTS (SELECT 1 FROM lines o WHERE o.game_id = l.game_id AND o.team_id = l.team_id AND o.player_id = m.player_id) AS together
    FROM lines l JOIN members m ON m.season = l.season AND m.team_id = l.team_id AND m.player_id <> l.player_id
)
SELECT season, team_id, player_id, teammate_id,
       count(*) FILTER (WHERE together) AS games_with, count(*) FILTER (WHERE NOT together) AS games_without,
       avg(points) FILTER (WHERE together) AS avg_points_with, avg(points) FILTER (WHERE NOT together) AS avg_points_without,
       avg(points) FILTER (WHERE NOT together) - avg(points) FILTER (WHERE together) AS effect
FROM split GROUP BY ALL
HAVING count(*) FILTER (WHERE together) > 0 AND count(*) FILTER (WHERE NOT together) > 0
