SELECT category, quarter, median, lag(median) OVER (PARTITION BY category ORDER BY quarter) AS previous_median,
       median - lag(median) OVER (PARTITION BY category ORDER BY quarter) AS change
FROM (SELECT trans_type AS category, quarter, round(quantile_cont(CAST(amount AS DOUBLE), 0.5), 4) AS median
      FROM history GROUP BY trans_type, quarter)
