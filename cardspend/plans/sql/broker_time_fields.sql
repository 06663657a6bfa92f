SELECT topic, "partition", "offset",
       CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       strftime(timezone('UTC', "timestamp"), '%H-%M-%S') AS time,
       CAST(isodow(timezone('UTC', "timestamp")) AS INTEGER) AS day_of_week
FROM txn_messages
