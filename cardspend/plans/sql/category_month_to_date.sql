SELECT name, month, trans_type, CAST(total_transaction AS DOUBLE) AS total_transaction FROM cat_mtd
