SELECT name, trans_type, CAST(live_total AS DOUBLE) AS total_transaction FROM live_cat
