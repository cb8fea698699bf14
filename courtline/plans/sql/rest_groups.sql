, gaps AS (
    SELECT player_name, points,
           date_diff('day', lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date, game_id), game_date) AS gap
    FROM joined
),
groups AS (
    SELECT player_name,
           count(*) FILTER (WHERE gap = 1) AS back_to_back_games,
           sum(points) FILTER (WHERE gap = 1) AS bs,
           count(*) FILTER (WHERE gap > 1) AS rested_games,
           sum(points) FILTER (WHERE gap > 1) AS rs
    FROM gaps GROUP BY player_name
),
rounded AS (
    SELECT *,
           CASE WHEN back_to_back_games > 0 THEN CAST(sign(bs) * ((20 * abs(CAST(bs AS HUGEINT)) + back_to_back_games) // (2 * back_to_back_games)) AS DOUBLE) / 10 END AS avg_points_back_to_back,
           CASE WHEN rested_games > 0 THEN CAST(sign(rs) * ((20 * abs(CAST(rs AS HUGEINT)) + rested_games) // (2 * rested_games)) AS DOUBLE) / 10 END AS avg_points_with_rest,
           CASE WHEN back_to_back_games > 0 AND rested_games > 0
                THEN CAST(CAST(bs AS HUGEINT) * rested_games - CAST(rs AS HUGEINT) * back_to_back_games AS DOUBLE)
                     / CAST(CAST(back_to_back_games AS HUGEINT) * rested_games AS DOUBLE) END AS exact_diff,
           CAST(bs AS DOUBLE) / nullif(back_to_back_games, 0) - CAST(rs AS DOUBLE) / nullif(rested_games, 0) AS rest_diff
    FROM groups
)
