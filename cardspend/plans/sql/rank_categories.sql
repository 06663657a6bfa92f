SELECT name, trans_type, CAST(total_transaction AS DOUBLE) AS total_transaction, rank FROM ranked
