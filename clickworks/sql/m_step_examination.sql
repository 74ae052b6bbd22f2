-- One maximisation step from alpha = gamma = 1/2, per rank over all queries.
WITH imp AS (
  SELECT CAST(generate_subscripts(results, 1) AS BIGINT) AS rank, unnest(results).clicked AS clicked
  FROM search_sessions
  WHERE results IS NOT NULL
    AND len(list_filter(results, lambda x: x IS NULL OR x.resultId IS NULL OR x.clicked IS NULL)) = 0
)
SELECT rank,
       1 + sum(CASE WHEN clicked THEN 1.0 ELSE 1.0 / 3 END) AS examNumerator,
       CAST(2 + count(*) AS BIGINT) AS examDenominator
FROM imp GROUP BY rank
