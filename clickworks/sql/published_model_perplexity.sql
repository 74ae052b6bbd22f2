-- How well the published parameters predict each archived impression, per rank.
WITH shown AS (
  SELECT query, unnest(results) AS r, unnest(range(1, len(results) + 1)) AS rank
  FROM search_sessions
  WHERE results IS NOT NULL
    AND len(list_filter(results, lambda x: x IS NULL OR x.resultId IS NULL OR x.clicked IS NULL)) = 0
), alphas AS (
  SELECT query, resultId, attrNumerator / attrDenominator AS alpha FROM attr_params
), gammas AS (
  SELECT rank, examNumerator / examDenominator AS gamma FROM exam_params
), scored AS (
  SELECT s.rank, s.r.clicked AS clicked,
         CASE WHEN alpha > 0 AND alpha < 1 THEN alpha END AS a,
         CASE WHEN gamma > 0 AND gamma < 1 THEN gamma ELSE 0.5 END AS g
  FROM shown s
  LEFT JOIN alphas ON alphas.query = s.query AND alphas.resultId = s.r.resultId
  LEFT JOIN gammas ON gammas.rank = s.rank
)
SELECT rank, count(*), CAST(sum(CAST(clicked AS INTEGER)) AS BIGINT), count(*) - count(a),
       sum(COALESCE(a, 0.5) * g),
       pow(2, -avg(CASE WHEN clicked THEN log2(COALESCE(a, 0.5) * g) ELSE log2(1 - COALESCE(a, 0.5) * g) END))
FROM scored GROUP BY rank
