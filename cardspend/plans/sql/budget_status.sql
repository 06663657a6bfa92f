SELECT name, CAST(sum_today AS DOUBLE) AS sum_today, CAST(sum_this_month AS DOUBLE) AS sum_this_month,
       CASE WHEN sum_this_month < 1000 THEN 'well_under' WHEN sum_this_month < 1700 THEN 'on_track'
            WHEN sum_this_month < 2000 THEN 'near_limit' ELSE 'over_budget' END AS status
FROM mtd
