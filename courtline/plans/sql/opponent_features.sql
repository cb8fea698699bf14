, opponents AS (
    SELECT f.*, CASE l.team_id WHEN f.home_team_id THEN f.away_team_id WHEN f.away_team_id THEN f.home_team_id END AS opponent_team_id
    FROM features f LEFT JOIN lines l ON l.game_id = f.game_id AND l.player_id = f.player_id
),
defence AS (
    SELECT now.team_id, now.game_date, avg(earlier.allowed) AS allowed
    FROM (SELECT DISTINCT team_id, game_date FROM sides) now
    JOIN sides earlier ON earlier.team_id = now.team_id AND earlier.game_date < now.game_date
    GROUP BY now.team_id, now.game_date HAVING count(*) >= 3
)
SELECT o.*, d.allowed AS opponent_points_allowed
FROM opponents o LEFT JOIN defence d ON d.team_id = o.opponent_team_id AND d.game_date = o.game_date
