, seq AS (
    SELECT player_id, player_name, game_id, game_date, home_team_id, away_team_id, team_id, points, minutes_played,
           sum(points) OVER prior10 AS p10_sum, count(points) OVER prior10 AS p10_n,
           sum(points) OVER before AS b_sum, count(points) OVER before AS b_n,
           date_diff('day', lag(game_date) OVER w, game_date) AS days_rest
    FROM joined
    WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id),
           prior10 AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           before AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
features AS (
    SELECT player_id, player_name, game_id, game_date, home_team_id, away_team_id, team_id, points, minutes_played,
           CASE WHEN p10_n >= 3 THEN CAST(p10_sum AS DOUBLE) / p10_n END AS rolling_10_avg,
           CASE WHEN b_n >= 3 THEN CAST(b_sum AS DOUBLE) / b_n END AS season_avg_so_far,
           CASE WHEN home_team_id = team_id THEN 1 ELSE 0 END AS is_home,
           CAST(days_rest AS INTEGER) AS days_rest,
           CASE WHEN days_rest = 1 THEN 1 ELSE 0 END AS is_back_to_back,
           CASE WHEN p10_n >= 3 AND b_n >= 3 THEN CAST(p10_sum AS DOUBLE) / p10_n - CAST(b_sum AS DOUBLE) / b_n END AS hot_cold_diff,
           CASE WHEN p10_n >= 3 AND points > CAST(p10_sum AS DOUBLE) / p10_n THEN 1 ELSE 0 END AS target_over
    FROM seq
    WHERE p10_n >= 3 AND b_n >= 3 AND days_rest IS NOT NULL
)
