SELECT name, month, CAST(SUM(amount) AS DOUBLE) AS total_transaction, CAST(MAX(amount) AS DOUBLE) AS maximum_transaction
FROM history GROUP BY name, month
