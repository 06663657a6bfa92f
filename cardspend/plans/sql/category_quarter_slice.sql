SELECT CAST(amount AS DOUBLE) AS amount FROM history
WHERE quarter = '2016-Q2' AND trans_type = 'groceries'
