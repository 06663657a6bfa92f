SELECT name, CAST(sum_today AS DOUBLE) AS sum_today, CAST(sum_this_month AS DOUBLE) AS sum_this_month,
       status_before, status
FROM (SELECT *,
        CASE WHEN sum_this_month - sum_today < 1000 THEN 'well_under' WHEN sum_this_month - sum_today < 1700 THEN 'on_track'
             WHEN sum_this_month - sum_today < 2000 THEN 'near_limit' ELSE 'over_budget' END AS status_before,
        CASE WHEN sum_this_month < 1000 THEN 'well_under' WHEN sum_this_month < 1700 THEN 'on_track'
             WHEN sum_this_month < 2000 THEN 'near_limit' ELSE 'over_budget' END AS status
      FROM mtd)
WHERE list_position(['well_under', 'on_track', 'near_limit', 'over_budget'], status)
    > list_position(['well_under', 'on_track', 'near_limit', 'over_budget'], status_before)
