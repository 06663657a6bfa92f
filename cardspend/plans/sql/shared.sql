-- Shared definitions for the reference SQL (DuckDB) of the jobs, over the
-- views card_txn, txn_lines, txn_messages and holder_requests.
-- The report day is 2016-06-15 throughout.
line_text AS (
  -- single-quoted keys and strings become double-quoted; double-quoted strings stay
  SELECT path, line_no, line,
         regexp_replace(line, '"((?:[^"\\]|\\.)*)"|''((?:[^''\\]|\\.)*)''', '"\1\2"', 'g') AS j
  FROM txn_lines
),
line_obj AS (
  SELECT path, line_no, line,
         CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o
  FROM line_text
),
message_obj AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS o
  FROM txn_messages WHERE topic = 'card-transactions'
),
records AS (
  SELECT 'card_txn' AS source, NULL::VARCHAR AS path, NULL::BIGINT AS line_no,
         NULL::INTEGER AS "partition", NULL::BIGINT AS "offset", NULL::TIMESTAMPTZ AS "timestamp",
         date, day_of_week, time, name, trans_type, amount
  FROM card_txn
  UNION ALL
  SELECT src, path, line_no, "partition", "offset", "timestamp",
    CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END,
    CASE WHEN json_type(o, '$.day_of_week') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(o, '$.day_of_week') AS INTEGER) END,
    CASE WHEN json_type(o, '$.time') = 'VARCHAR' THEN json_extract_string(o, '$.time') END,
    CASE WHEN json_type(o, '$.name') = 'VARCHAR' THEN json_extract_string(o, '$.name') END,
    CASE WHEN json_type(o, '$.trans_type') = 'VARCHAR' THEN json_extract_string(o, '$.trans_type') END,
    CASE WHEN json_type(o, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(o, '$.amount') AS DOUBLE) END
  FROM (SELECT 'txn_lines' AS src, path, line_no, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset",
               NULL::TIMESTAMPTZ AS "timestamp", o FROM line_obj
        UNION ALL
        SELECT 'txn_messages', NULL, NULL, "partition", "offset", "timestamp", o FROM message_obj)
),
checked AS (
  SELECT *,
    COALESCE(date IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
      AND time IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3])-[0-5][0-9]-[0-5][0-9]')
      AND day_of_week BETWEEN 1 AND 7 AND name IS NOT NULL AND trans_type IS NOT NULL
      AND amount IS NOT NULL AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) IS NOT NULL, FALSE) AS is_valid
  FROM records
),
typed AS (
  SELECT source, "partition", "offset", "timestamp",
         CAST(date AS DATE) AS date, strftime(CAST(date AS DATE), '%Y-%m') AS month,
         CAST(year(CAST(date AS DATE)) AS VARCHAR) || '-Q' || CAST(quarter(CAST(date AS DATE)) AS VARCHAR) AS quarter,
         day_of_week, time, name, trans_type,
         CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount,
         strptime(date || ' ' || time, '%Y-%m-%d %H-%M-%S') AS event_ts
  FROM checked WHERE is_valid
),
history AS (SELECT * FROM typed WHERE source IN ('card_txn', 'txn_lines')),
cut AS (SELECT * FROM history WHERE date < DATE '2016-06-15'),
live AS (SELECT * FROM typed WHERE source = 'txn_messages'),
log AS (
  SELECT name, date, time,
         first(day_of_week ORDER BY amount DESC, trans_type, day_of_week) AS day_of_week,
         SUM(amount) AS transaction,
         first(trans_type ORDER BY amount DESC, trans_type) AS trans_type
  FROM live GROUP BY name, date, time
),
monthly AS (
  SELECT name, month, SUM(amount) AS total_transaction, MAX(amount) AS maximum_transaction
  FROM cut GROUP BY name, month
),
daily AS (
  SELECT name, date, SUM(amount) AS total_transaction, MAX(amount) AS maximum_transaction
  FROM cut GROUP BY name, date
),
holders AS (
  SELECT name FROM cut UNION SELECT name FROM log WHERE date <= DATE '2016-06-15'
),
today AS (
  SELECT h.name, COALESCE(t.s, 0) AS sum_today
  FROM holders h LEFT JOIN (SELECT name, SUM(transaction) AS s FROM log
                            WHERE date = DATE '2016-06-15' GROUP BY name) t USING (name)
),
mtd AS (
  SELECT t.name, t.sum_today, COALESCE(m.total_transaction, 0) + t.sum_today AS sum_this_month
  FROM today t LEFT JOIN (SELECT * FROM monthly WHERE month = '2016-06') m USING (name)
),
batch_cat AS (
  SELECT name, trans_type, SUM(amount) AS batch_total FROM cut WHERE month = '2016-06' GROUP BY name, trans_type
),
live_cat AS (
  SELECT name, trans_type, SUM(transaction) AS live_total FROM log
  WHERE date = DATE '2016-06-15' GROUP BY name, trans_type
),
cat_mtd AS (
  SELECT name, '2016-06' AS month, trans_type,
         COALESCE(b.batch_total, 0) + COALESCE(l.live_total, 0) AS total_transaction
  FROM batch_cat b FULL OUTER JOIN live_cat l USING (name, trans_type)
),
ranked AS (
  SELECT name, trans_type, total_transaction,
         CAST(row_number() OVER (PARTITION BY name ORDER BY total_transaction DESC, trans_type) AS INTEGER) AS rank
  FROM cat_mtd
),
cat_all AS (
  SELECT month, trans_type, SUM(amount) AS total_transaction, COUNT(DISTINCT name) AS distinct_users
  FROM cut GROUP BY month, trans_type
),
all_users AS (
  SELECT month, SUM(amount) AS total_transaction, MAX(amount) AS maximum_transaction,
         COUNT(DISTINCT name) AS distinct_users
  FROM cut GROUP BY month
)
