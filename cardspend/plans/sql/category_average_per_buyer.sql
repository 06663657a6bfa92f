SELECT month, trans_type, CAST(total_transaction AS DOUBLE) / distinct_users AS average_per_buyer FROM cat_all
