-- One impression per element of each non-null page, rank = 1-based position.
SELECT query, rank, r.resultId AS resultId, r.clicked AS clicked
FROM (
  SELECT query, CAST(generate_subscripts(results, 1) AS BIGINT) AS rank, unnest(results) AS r
  FROM search_sessions
)
