SELECT raw_amount, CAST(TRY_CAST(CAST(raw_amount AS VARCHAR) AS DECIMAL(18,2)) AS DOUBLE) AS amount
FROM (SELECT DISTINCT amount AS raw_amount FROM card_txn WHERE amount IS NOT NULL)
