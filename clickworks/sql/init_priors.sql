-- Impressions of usable sessions with starting statistics one half.
SELECT query, rank, r.resultId AS resultId, r.clicked AS clicked,
       1.0::DOUBLE AS attrNumerator, 2::BIGINT AS attrDenominator,
       1.0::DOUBLE AS examNumerator, 2::BIGINT AS examDenominator
FROM (
  SELECT query, CAST(generate_subscripts(results, 1) AS BIGINT) AS rank, unnest(results) AS r
  FROM search_sessions
  WHERE results IS NOT NULL
    AND len(list_filter(results, lambda x: x IS NULL OR x.resultId IS NULL OR x.clicked IS NULL)) = 0
)
