-- Each archived session as a JSON payload with nulls written out.
SELECT CAST(json_object('timestamp', timestamp, 'query', query, 'results', results) AS VARCHAR) AS value
FROM search_sessions
