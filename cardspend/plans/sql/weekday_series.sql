SELECT t.name, CAST(s.d AS DATE) AS date,
       CAST(CASE WHEN CAST(s.d AS DATE) = DATE '2016-06-15' THEN t.sum_today
                 ELSE COALESCE(w.total, 0) END AS DOUBLE) AS total
FROM today t
CROSS JOIN generate_series(TIMESTAMP '2016-05-11', TIMESTAMP '2016-06-15', INTERVAL 7 DAY) s(d)
LEFT JOIN (SELECT name, date, SUM(amount) AS total FROM cut WHERE day_of_week = 3 GROUP BY name, date) w
  ON w.name = t.name AND w.date = CAST(s.d AS DATE)
