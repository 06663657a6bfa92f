SELECT name, date, CAST(total_transaction AS DOUBLE) AS total_transaction,
       CAST(maximum_transaction AS DOUBLE) AS maximum_transaction
FROM daily
