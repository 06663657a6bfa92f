SELECT name, date, CAST(total_transaction AS DOUBLE) AS total_transaction,
       CAST(maximum_transaction AS DOUBLE) AS maximum_transaction
FROM daily
WHERE name IN (SELECT name_entered FROM holder_requests WHERE name_entered IS NOT NULL)
  AND date >= DATE '2016-06-08' AND date < DATE '2016-06-15'
