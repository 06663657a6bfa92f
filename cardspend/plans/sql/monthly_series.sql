SELECT m.name, s.month,
       CAST(CASE WHEN s.month = '2016-06' THEN m.sum_this_month ELSE COALESCE(ms.total_transaction, 0) END AS DOUBLE) AS total
FROM mtd m
CROSS JOIN (VALUES ('2016-03'), ('2016-04'), ('2016-05'), ('2016-06')) s(month)
LEFT JOIN monthly ms ON ms.name = m.name AND ms.month = s.month
