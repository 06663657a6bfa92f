SELECT month, CAST(total_transaction AS DOUBLE) AS total_transaction,
       CAST(maximum_transaction AS DOUBLE) AS maximum_transaction, distinct_users
FROM all_users
