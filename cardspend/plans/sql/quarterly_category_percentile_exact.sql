SELECT trans_type AS category, quarter,
       round(quantile_cont(CAST(amount AS DOUBLE), 0.25), 4) AS twenty_fifth,
       round(quantile_cont(CAST(amount AS DOUBLE), 0.5), 4) AS fiftieth,
       round(quantile_cont(CAST(amount AS DOUBLE), 0.75), 4) AS seventy_fifth,
       round(quantile_cont(CAST(amount AS DOUBLE), 0.9), 4) AS ninetieth
FROM history GROUP BY trans_type, quarter
