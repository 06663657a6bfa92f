SELECT day_of_week,
       CASE day_of_week WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
         WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday'
         ELSE 'nothing' END AS weekday_name,
       COUNT(*) AS rows
FROM card_txn GROUP BY day_of_week
