SELECT target_over, count(*) AS rows, count(*) / (SELECT count(*) FROM features) AS share,
       (SELECT count(*) FROM joined) AS rows_before, (SELECT count(*) FROM features) AS rows_after
FROM features GROUP BY target_over
