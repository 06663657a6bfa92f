SELECT name, month, CAST(SUM(CASE WHEN late THEN 0 ELSE c END) AS DOUBLE) AS issued_total,
       CAST(SUM(c) AS DOUBLE) AS corrected_total, CAST(COUNT(*) FILTER (late) AS BIGINT) AS late_records
FROM (SELECT name, substr(date, 1, 7) AS month, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS c,
             source = 'txn_lines' AND strptime(regexp_extract(path, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), '%Y/%m/%d')
               >= date_trunc('month', CAST(date AS DATE)) + INTERVAL 1 MONTH AS late
      FROM checked WHERE is_valid AND source IN ('card_txn', 'txn_lines') AND date < '2016-06-01')
GROUP BY 1, 2 HAVING SUM(CASE WHEN late THEN 0 ELSE c END) <> SUM(c)
