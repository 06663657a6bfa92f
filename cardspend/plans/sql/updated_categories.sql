SELECT b.name, '2016-06' AS month, b.trans_type,
       CAST(b.batch_total + COALESCE(l.live_total, 0) AS DOUBLE) AS total_transaction
FROM batch_cat b LEFT JOIN live_cat l USING (name, trans_type)
