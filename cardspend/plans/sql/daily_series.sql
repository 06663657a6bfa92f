SELECT t.name, CAST(s.d AS DATE) AS date,
       CAST(CASE WHEN CAST(s.d AS DATE) = DATE '2016-06-15' THEN t.sum_today
                 ELSE COALESCE(d.total_transaction, 0) END AS DOUBLE) AS total
FROM today t
CROSS JOIN generate_series(TIMESTAMP '2016-06-08', TIMESTAMP '2016-06-15', INTERVAL 1 DAY) s(d)
LEFT JOIN daily d ON d.name = t.name AND d.date = CAST(s.d AS DATE)
