SELECT name, date, time, day_of_week, CAST(transaction AS DOUBLE) AS transaction, trans_type FROM log
