, summed AS (SELECT game_id, team_id, CAST(sum(points) AS BIGINT) AS points FROM lines GROUP BY game_id, team_id)
SELECT s.game_id, s.side, s.team_id, s.score, t.points AS team_box_points, coalesce(p.points, 0) AS player_points,
       coalesce(s.score = t.points AND s.score = coalesce(p.points, 0), false) AS agrees
FROM sides s
LEFT JOIN team_game_stats t ON t.game_id = s.game_id AND t.team_id = s.team_id
LEFT JOIN summed p ON p.game_id = s.game_id AND p.team_id = s.team_id
