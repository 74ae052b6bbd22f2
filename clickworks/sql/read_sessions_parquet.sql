-- The archived sessions as stored.
SELECT query, timestamp, results FROM search_sessions
