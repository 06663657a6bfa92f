SELECT name, trans_type, CAST(total_transaction AS DOUBLE) AS total_transaction,
       CASE WHEN SUM(total_transaction) OVER (PARTITION BY name) = 0 THEN NULL
            ELSE CAST(total_transaction AS DOUBLE) / CAST(SUM(total_transaction) OVER (PARTITION BY name) AS DOUBLE)
       END AS share
FROM cat_mtd
