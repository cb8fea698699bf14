, counts AS (
    SELECT k.PLAYER_ID AS player_id,
           count(*) FILTER (WHERE k.TEAM_ID IS DISTINCT FROM p.team_id) AS other_team_games,
           count(*) AS total_games
    FROM kept_box k JOIN players p ON p.player_id = k.PLAYER_ID
    GROUP BY k.PLAYER_ID
)
SELECT c.player_id, p.player_name, p.team_id, c.other_team_games, c.total_games
FROM counts c JOIN players p USING (player_id)
WHERE c.other_team_games > 0
