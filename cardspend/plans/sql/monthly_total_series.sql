SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position, month,
       CAST(total_transaction AS DOUBLE) AS total_transaction
FROM all_users
