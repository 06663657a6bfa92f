SELECT request_id, requested_at, name, CAST(sum_today AS DOUBLE) AS sum_today, CAST(s AS DOUBLE) AS sum_this_month,
       CASE WHEN s < 1000 THEN 'well_under' WHEN s < 1700 THEN 'on_track'
            WHEN s < 2000 THEN 'near_limit' ELSE 'over_budget' END AS status
FROM (SELECT *, sum_today + COALESCE((SELECT total_transaction FROM monthly m WHERE m.month = '2016-06' AND m.name = r.name), 0) AS s
      FROM (SELECT q.request_id, q.requested_at, q.name_entered AS name, COALESCE(SUM(l.amount), 0) AS sum_today
            FROM holder_requests q LEFT JOIN live l
              ON l.name = q.name_entered AND l.date = DATE '2016-06-15' AND l."timestamp" <= q.requested_at
            WHERE q.name_entered <> '' GROUP BY q.request_id, q.requested_at, q.name_entered) r)
