SELECT date, last_arrival, quiet_hours, quiet_hours >= 24 AS ready
FROM (SELECT date, last_arrival,
             CAST(floor((epoch(MAX(last_arrival) OVER ()) - epoch(last_arrival)) / 3600) AS BIGINT) AS quiet_hours
      FROM (SELECT CAST(date AS DATE) AS date,
                   MAX(strptime(regexp_extract(path, '^archive/card-transactions/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1),
                                '%Y/%m/%d/%H')) AS last_arrival
            FROM checked WHERE source = 'txn_lines' AND is_valid GROUP BY 1))
