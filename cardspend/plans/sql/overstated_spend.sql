SELECT name, substr(date, 1, 7) AS month, CAST(SUM(c * n) AS DOUBLE) AS total_transaction, CAST(SUM(n - 1) AS BIGINT) AS copies,
       CAST(SUM(c * (n - 1)) AS DOUBLE) AS overstated
FROM (SELECT date, day_of_week, time, name, trans_type, amount, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS c, COUNT(*) AS n
      FROM checked WHERE is_valid GROUP BY date, day_of_week, time, name, trans_type, amount)
GROUP BY 1, 2 HAVING SUM(n - 1) > 0
