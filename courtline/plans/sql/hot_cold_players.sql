, seq AS (
    SELECT j.*,
           sum(points) OVER w10 AS trail_sum, count(points) OVER w10 AS trail_n,
           sum(points) OVER (PARTITION BY player_id) AS total_sum,
           count(points) OVER (PARTITION BY player_id) AS total_n
    FROM joined j
    WINDOW w10 AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
diffs AS (
    SELECT *, CAST(trail_sum AS HUGEINT) * total_n - CAST(total_sum AS HUGEINT) * trail_n AS num,
           CAST(trail_n AS HUGEINT) * total_n AS den
    FROM seq WHERE game_date = (SELECT max(game_date) FROM joined)
),
scored AS (
    SELECT player_name, player_id, game_id, game_date, points,
           CAST(sign(trail_sum) * ((20 * abs(CAST(trail_sum AS HUGEINT)) + trail_n) // (2 * trail_n)) AS DOUBLE) / 10 AS rolling_10_avg,
           CAST(sign(total_sum) * ((20 * abs(CAST(total_sum AS HUGEINT)) + total_n) // (2 * total_n)) AS DOUBLE) / 10 AS season_avg,
           CAST(sign(num) * ((20 * abs(num) + den) // (2 * den)) AS DOUBLE) / 10 AS diff_from_season_avg
    FROM diffs
)
SELECT CAST(row_number() OVER (ORDER BY diff_from_season_avg DESC NULLS FIRST, player_name, player_id, game_id) AS INTEGER) AS rank,
       player_name, game_date, points, rolling_10_avg, season_avg, diff_from_season_avg
FROM scored
ORDER BY rank
LIMIT 10
