SELECT name, CAST(SUM(amount) AS DOUBLE) AS sum_today FROM live
WHERE date = DATE '2016-06-15' GROUP BY name
