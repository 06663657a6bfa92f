SELECT 'daily_summary' AS table_name, COUNT(*) AS rows, CAST(SUM(total_transaction) AS DOUBLE) AS total_transaction FROM daily
UNION ALL
SELECT 'day_of_week_summary', COUNT(*), CAST(SUM(t) AS DOUBLE)
FROM (SELECT name, day_of_week, date, SUM(amount) AS t FROM cut GROUP BY name, day_of_week, date)
UNION ALL
SELECT 'monthly_summary', COUNT(*), CAST(SUM(total_transaction) AS DOUBLE) FROM monthly
UNION ALL
SELECT 'monthly_summary_all_users', COUNT(*), CAST(SUM(total_transaction) AS DOUBLE) FROM all_users
UNION ALL
SELECT 'user_category_summary', COUNT(*), CAST(SUM(t) AS DOUBLE)
FROM (SELECT name, trans_type, month, SUM(amount) AS t FROM cut GROUP BY name, trans_type, month)
UNION ALL
SELECT 'category_summary_all_users', COUNT(*), CAST(SUM(total_transaction) AS DOUBLE) FROM cat_all
UNION ALL
SELECT 'quarterly_category_percentile', COUNT(*), NULL::DOUBLE FROM (SELECT DISTINCT trans_type, quarter FROM cut)
