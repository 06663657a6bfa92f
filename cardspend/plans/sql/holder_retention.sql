SELECT first_month, CAST(months_after AS INTEGER) AS months_after, holders, COALESCE(active, 0) AS active,
       COALESCE(active, 0) / holders AS retention, CAST(COALESCE(total, 0) AS DOUBLE) AS total_transaction
FROM (SELECT first_month, COUNT(*) AS holders,
             unnest(generate_series(0, date_diff('month', CAST(first_month || '-01' AS DATE), DATE '2016-05-01'))) AS months_after
      FROM (SELECT MIN(month) AS first_month FROM monthly WHERE month < '2016-06' GROUP BY name) GROUP BY first_month)
LEFT JOIN (SELECT first_month, date_diff('month', CAST(first_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS months_after,
                  COUNT(*) AS active, SUM(total_transaction) AS total
           FROM (SELECT month, total_transaction, MIN(month) OVER (PARTITION BY name) AS first_month FROM monthly WHERE month < '2016-06')
           GROUP BY 1, 2) USING (first_month, months_after)
