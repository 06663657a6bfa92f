SELECT month, trans_type, CAST(total_transaction AS DOUBLE) AS total_transaction, distinct_users
FROM cat_all
