, placed AS (
    SELECT l.season, t.league_id, l.player_id, l.game_id, l.points,
           CASE l.team_id WHEN l.home_team_id THEN 'home' WHEN l.away_team_id THEN 'away' ELSE 'neither' END AS venue
    FROM lines l JOIN (
        SELECT id, league_id FROM team_list QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq) = 1
    ) t ON t.id = l.home_team_id
)
SELECT season, league_id, venue, player_id, count(DISTINCT game_id) AS games, count(DISTINCT player_id_) AS players,
       count(*) AS lines, CAST(sum(points) AS BIGINT) AS total_points, sum(points) / count(*) AS avg_points
FROM (SELECT *, player_id AS player_id_ FROM placed)
GROUP BY CUBE (season, league_id, venue, player_id)
