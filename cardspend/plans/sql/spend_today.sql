SELECT name, CAST(sum_today AS DOUBLE) AS sum_today FROM today
