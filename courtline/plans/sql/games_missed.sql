, ordered AS (
    SELECT player_id, season, team_id, game_date AS last_played,
           lead(game_date) OVER w AS returned, lead(team_id) OVER w AS next_team
    FROM lines WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date, game_id)
)
SELECT o.player_id, o.season, o.team_id, o.last_played, o.returned, count(*) AS games_missed
FROM ordered o JOIN games g
     ON g.season = o.season AND o.team_id IN (g.home_team_id, g.away_team_id)
    AND g.game_date > o.last_played AND (o.returned IS NULL OR g.game_date < o.returned AND o.next_team = o.team_id)
GROUP BY o.player_id, o.season, o.team_id, o.last_played, o.returned
