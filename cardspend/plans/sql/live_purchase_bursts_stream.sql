SELECT name, MIN(event_ts) AS first_ts, MAX(event_ts) AS last_ts, COUNT(*) AS purchases, CAST(SUM(amount) AS DOUBLE) AS total
FROM (SELECT *, SUM(begins) OVER (PARTITION BY name ORDER BY event_ts) AS run
      FROM (SELECT *, CASE WHEN event_ts - LAG(event_ts) OVER (PARTITION BY name ORDER BY event_ts) <= INTERVAL 60 SECOND
                           THEN 0 ELSE 1 END AS begins
            FROM (SELECT name, event_ts, SUM(amount) AS amount FROM live GROUP BY name, event_ts)))
GROUP BY name, run HAVING COUNT(*) >= 3
