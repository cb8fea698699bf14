, groups AS (
    SELECT player_name, count(*) AS total_games,
           sum(CASE WHEN home_team_id = team_id THEN points END) AS hs,
           count(*) FILTER (WHERE home_team_id = team_id) AS home_games,
           sum(CASE WHEN away_team_id = team_id THEN points END) AS aws,
           count(*) FILTER (WHERE away_team_id = team_id) AS away_games
    FROM joined GROUP BY player_name
),
rounded AS (
    SELECT *,
           CASE WHEN home_games > 0 THEN CAST(sign(hs) * ((20 * abs(CAST(hs AS HUGEINT)) + home_games) // (2 * home_games)) AS DOUBLE) / 10 END AS avg_points_home,
           CASE WHEN away_games > 0 THEN CAST(sign(aws) * ((20 * abs(CAST(aws AS HUGEINT)) + away_games) // (2 * away_games)) AS DOUBLE) / 10 END AS avg_points_away,
           CASE WHEN home_games > 0 AND away_games > 0
                THEN CAST(CAST(hs AS HUGEINT) * away_games - CAST(aws AS HUGEINT) * home_games AS DOUBLE)
                     / CAST(CAST(home_games AS HUGEINT) * away_games AS DOUBLE) END AS exact_diff,
           CAST(hs AS DOUBLE) / nullif(home_games, 0) - CAST(aws AS DOUBLE) / nullif(away_games, 0) AS home_away_diff
    FROM groups
)
