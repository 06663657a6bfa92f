SELECT name, day_of_week, date, CAST(SUM(amount) AS DOUBLE) AS total_transaction,
       CAST(MAX(amount) AS DOUBLE) AS maximum_transaction
FROM cut GROUP BY name, day_of_week, date
