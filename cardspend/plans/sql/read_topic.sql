SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM txn_messages WHERE topic = 'card-transactions'
