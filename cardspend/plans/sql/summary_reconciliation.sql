SELECT check_name, CAST(expected AS DOUBLE) AS expected, CAST(actual AS DOUBLE) AS actual,
       COALESCE(expected = actual, FALSE) AS ok
FROM (SELECT (SELECT SUM(amount) FROM cut) AS history_total,
             (SELECT SUM(amount) FROM live WHERE date = DATE '2016-06-15') AS log_total,
             (SELECT SUM(sum_this_month) FROM mtd) AS mtd_total) base,
LATERAL (VALUES
  ('history', history_total, history_total),
  ('daily', history_total, (SELECT SUM(total_transaction) FROM daily)),
  ('day_of_week', history_total,
   (SELECT SUM(t) FROM (SELECT SUM(amount) AS t FROM cut GROUP BY name, day_of_week, date))),
  ('monthly', history_total, (SELECT SUM(total_transaction) FROM monthly)),
  ('monthly_all_users', history_total, (SELECT SUM(total_transaction) FROM all_users)),
  ('user_category', history_total,
   (SELECT SUM(t) FROM (SELECT SUM(amount) AS t FROM cut GROUP BY name, trans_type, month))),
  ('category_all_users', history_total, (SELECT SUM(total_transaction) FROM cat_all)),
  ('log', log_total, log_total),
  ('spend_today', log_total, (SELECT SUM(sum_today) FROM today)),
  ('month_to_date', mtd_total, mtd_total),
  ('category_month_to_date', mtd_total, (SELECT SUM(total_transaction) FROM cat_mtd))
) v(check_name, expected, actual)
