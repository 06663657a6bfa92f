SELECT name, CAST(sum_today AS DOUBLE) AS sum_today, CAST(total AS DOUBLE) / 5 AS average,
       CASE WHEN total > 0 THEN CAST(sum_today AS DOUBLE) / (CAST(total AS DOUBLE) / 5) END AS ratio
FROM (SELECT t.name, t.sum_today, COALESCE(w.total, 0) AS total FROM today t
      LEFT JOIN (SELECT name, SUM(amount) AS total FROM cut WHERE day_of_week = 3
                 AND date IN (DATE '2016-05-11', DATE '2016-05-18', DATE '2016-05-25', DATE '2016-06-01', DATE '2016-06-08')
                 GROUP BY name) w USING (name))
WHERE sum_today > 0 AND (total <= 0 OR sum_today * 5 > 3 * total)
