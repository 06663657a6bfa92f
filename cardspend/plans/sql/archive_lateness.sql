SELECT CAST(date AS DATE) AS date, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE arrival_hour > date_trunc('hour', event_ts)) AS late_lines,
       MAX(arrival_hour) AS last_arrival
FROM (SELECT date, strptime(date || ' ' || time, '%Y-%m-%d %H-%M-%S') AS event_ts,
             strptime(regexp_extract(path, '^archive/card-transactions/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1),
                      '%Y/%m/%d/%H') AS arrival_hour
      FROM checked WHERE source = 'txn_lines' AND is_valid)
GROUP BY 1
