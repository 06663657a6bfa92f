SELECT j."partition", j."offset", timezone('UTC', j."timestamp") AS "timestamp", m.value,
       CASE WHEN j.is_valid THEN CAST(j.date AS DATE) END AS date
FROM checked j JOIN message_obj m USING ("partition", "offset")
WHERE j.source = 'txn_messages'
