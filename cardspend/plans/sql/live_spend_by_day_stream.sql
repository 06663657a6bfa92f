SELECT name, date, CAST(sum_day AS DOUBLE) AS sum_day, CAST(s AS DOUBLE) AS sum_this_month,
       CASE WHEN s < 1000 THEN 'well_under' WHEN s < 1700 THEN 'on_track'
            WHEN s < 2000 THEN 'near_limit' ELSE 'over_budget' END AS status
FROM (SELECT *, SUM(sum_day) OVER (PARTITION BY name, month ORDER BY date) AS s
      FROM (SELECT name, month, date, SUM(amount) AS sum_day FROM typed WHERE source IN ('txn_lines', 'txn_messages')
            GROUP BY name, month, date))
