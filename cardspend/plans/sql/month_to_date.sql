SELECT name, CAST(sum_today AS DOUBLE) AS sum_today, CAST(sum_this_month AS DOUBLE) AS sum_this_month FROM mtd
