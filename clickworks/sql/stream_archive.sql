-- Every non-null payload with the UTC day folder of its broker time.
SELECT strftime(timezone('UTC', broker_ts), '%Y') AS year, strftime(timezone('UTC', broker_ts), '%m') AS month,
       strftime(timezone('UTC', broker_ts), '%d') AS day, value
FROM session_messages WHERE value IS NOT NULL
