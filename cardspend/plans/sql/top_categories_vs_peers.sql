SELECT r.name, r.rank, r.trans_type, CAST(r.total_transaction AS DOUBLE) AS total_transaction,
       CAST(c.total_transaction AS DOUBLE) / c.distinct_users AS peer_average
FROM ranked r LEFT JOIN (SELECT * FROM cat_all WHERE month = '2016-06') c USING (trans_type)
WHERE r.rank <= 5
