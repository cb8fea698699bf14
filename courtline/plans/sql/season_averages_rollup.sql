, sums AS (
    SELECT player_id, season, count(*) AS n, sum(points) AS pts, sum(rebounds) AS reb, sum(assists) AS ast
    FROM joined GROUP BY player_id, season
)
SELECT player_id, season, CAST(n AS INTEGER) AS games_played,
       CAST(CAST(sign(pts) * ((20000 * abs(CAST(pts AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38, 0)) / 10000 AS DECIMAL(12, 4)) AS avg_points,
       CAST(CAST(sign(reb) * ((20000 * abs(CAST(reb AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38, 0)) / 10000 AS DECIMAL(12, 4)) AS avg_rebounds,
       CAST(CAST(sign(ast) * ((20000 * abs(CAST(ast AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38, 0)) / 10000 AS DECIMAL(12, 4)) AS avg_assists
FROM sums
