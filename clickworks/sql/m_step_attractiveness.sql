-- One maximisation step from alpha = gamma = 1/2: unclicked posteriors are 1/3.
WITH imp AS (
  SELECT query, r.resultId AS resultId, r.clicked AS clicked
  FROM (SELECT query, unnest(results) AS r FROM search_sessions
        WHERE results IS NOT NULL
          AND len(list_filter(results, lambda x: x IS NULL OR x.resultId IS NULL OR x.clicked IS NULL)) = 0)
)
SELECT query, resultId,
       1 + sum(CASE WHEN clicked THEN 1.0 ELSE 1.0 / 3 END) AS attrNumerator,
       CAST(2 + count(*) AS BIGINT) AS attrDenominator
FROM imp GROUP BY query, resultId
