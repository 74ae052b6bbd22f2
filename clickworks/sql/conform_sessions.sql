-- The archived sessions in the session schema.
SELECT query, timestamp, results FROM search_sessions
