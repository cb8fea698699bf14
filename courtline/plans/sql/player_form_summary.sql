, ranked AS (
    SELECT player_id, points,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) AS rn
    FROM joined
),
form AS (
    SELECT player_id,
           avg(points) AS season_avg,
           avg(points) FILTER (WHERE rn <= 10) AS last_10_avg,
           count(*) AS games_played
    FROM ranked GROUP BY player_id
)
SELECT f.player_id, p.player_name, f.season_avg, f.last_10_avg, f.last_10_avg - f.season_avg AS diff,
       f.games_played,
       CASE WHEN f.last_10_avg - f.season_avg > 2 THEN 'HOT'
            WHEN f.last_10_avg - f.season_avg < -2 THEN 'COLD' ELSE 'NORMAL' END AS status
FROM form f JOIN players p USING (player_id)
