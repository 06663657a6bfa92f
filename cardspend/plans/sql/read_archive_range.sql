SELECT path, line_no, line FROM txn_lines
WHERE try_strptime(regexp_extract(path, '^archive/card-transactions/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')
      BETWEEN DATE '2016-06-01' AND DATE '2016-06-14'
