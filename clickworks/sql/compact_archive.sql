-- The newest two sessions per query by timestamp text, ties broken by the page.
SELECT query, timestamp, results, rn FROM (
  SELECT query, timestamp, results,
         CAST(row_number() OVER (PARTITION BY query ORDER BY timestamp DESC NULLS LAST, results ASC NULLS FIRST) AS INTEGER) AS rn
  FROM search_sessions
) WHERE rn <= 2
