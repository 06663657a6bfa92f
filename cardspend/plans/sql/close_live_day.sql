, closed AS (SELECT * FROM typed WHERE date < DATE '2016-06-16')
SELECT 'daily_summary' AS table_name, COUNT(*) AS rows, CAST(SUM(t) AS DOUBLE) AS total_transaction
FROM (SELECT SUM(amount) AS t FROM closed GROUP BY name, date)
UNION ALL
SELECT 'day_of_week_summary', COUNT(*), CAST(SUM(t) AS DOUBLE) FROM (SELECT SUM(amount) AS t FROM closed GROUP BY name, day_of_week, date)
UNION ALL
SELECT 'monthly_summary', COUNT(*), CAST(SUM(t) AS DOUBLE) FROM (SELECT SUM(amount) AS t FROM closed GROUP BY name, month)
UNION ALL
SELECT 'monthly_summary_all_users', COUNT(*), CAST(SUM(t) AS DOUBLE) FROM (SELECT SUM(amount) AS t FROM closed GROUP BY month)
UNION ALL
SELECT 'user_category_summary', COUNT(*), CAST(SUM(t) AS DOUBLE) FROM (SELECT SUM(amount) AS t FROM closed GROUP BY name, trans_type, month)
UNION ALL
SELECT 'category_summary_all_users', COUNT(*), CAST(SUM(t) AS DOUBLE) FROM (SELECT SUM(amount) AS t FROM closed GROUP BY trans_type, month)
UNION ALL
SELECT 'quarterly_category_percentile', COUNT(*), NULL FROM (SELECT DISTINCT trans_type, quarter FROM closed)
UNION ALL
SELECT 'transaction_log', COUNT(*), CAST(COALESCE(SUM(transaction), 0) AS DOUBLE) FROM log WHERE date >= DATE '2016-06-16'
