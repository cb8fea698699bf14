, marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(team_id) OVER w IS DISTINCT FROM team_id THEN 1 ELSE 0 END AS starts
    FROM lines WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS UNBOUNDED PRECEDING) AS stint FROM marked
)
SELECT player_id, CAST(stint AS INTEGER) AS stint, min(team_id) AS team_id, min(game_date) AS first_game_date,
       max(game_date) AS last_game_date, count(*) AS games, avg(points) AS avg_points
FROM numbered GROUP BY player_id, stint
