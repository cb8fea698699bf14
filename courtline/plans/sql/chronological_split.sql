, cutoff AS (
    SELECT CAST(DATE '1970-01-01' + CAST(floor(quantile_cont(date_diff('day', DATE '1970-01-01', game_date), 0.8)) AS INTEGER) AS DATE) AS cutoff_date
    FROM features
)
SELECT c.cutoff_date,
       (SELECT count(*) FROM features f WHERE f.game_date <= c.cutoff_date) AS train_rows,
       (SELECT count(*) FROM features f WHERE f.game_date > c.cutoff_date) AS test_rows
FROM cutoff c
