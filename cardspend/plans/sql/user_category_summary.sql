SELECT name, trans_type, month, CAST(SUM(amount) AS DOUBLE) AS total_transaction
FROM cut GROUP BY name, trans_type, month
