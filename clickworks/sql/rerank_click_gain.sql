-- Clicks per query as archived, and their worth if each page were re-ranked by the published model.
WITH s AS (
  SELECT row_number() OVER () AS id, query, results FROM search_sessions
  WHERE len(results) > 0 AND len(list_filter(results, lambda r: r.resultId IS NULL OR r.clicked IS NULL)) = 0
), shown AS (
  SELECT id, query, CAST(generate_subscripts(results, 1) AS BIGINT) AS rank, unnest(results) AS r FROM s
), gammas AS (
  SELECT CAST(rank AS BIGINT) AS rank, examNumerator, examDenominator, examNumerator / nullif(examDenominator, 0) AS gamma FROM exam_params
), attr AS (
  SELECT DISTINCT query, resultId, attrNumerator, attrDenominator FROM attr_params
), scored AS (
  SELECT n.id, n.query, n.rank, n.r.clicked AS clicked, n.r.resultId AS resultId, e.gamma,
         CASE WHEN a.attrNumerator IS NULL OR a.attrDenominator IS NULL OR e.examNumerator IS NULL
                   OR e.examDenominator IS NULL OR a.attrNumerator = 0 OR e.examNumerator = 0 THEN 0.0
              ELSE CAST(printf('%.4f', (a.attrNumerator / a.attrDenominator) * (e.examNumerator / e.examDenominator)) AS DOUBLE)
         END AS score
  FROM shown n
  LEFT JOIN attr a ON a.query = n.query AND a.resultId = n.r.resultId
  LEFT JOIN gammas e ON e.rank = n.rank
), moved AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, resultId, rank) AS new_rank,
         bool_and(coalesce(gamma > 0, false)) OVER (PARTITION BY id) AS counts
  FROM scored
)
SELECT m.query, CAST(count(DISTINCT m.id) AS BIGINT) AS sessions, CAST(count(*) FILTER (m.clicked) AS BIGINT) AS clicks,
       coalesce(sum(g.gamma / m.gamma) FILTER (m.clicked), 0.0) AS estimatedClicks
FROM moved m JOIN gammas g ON g.rank = m.new_rank
WHERE m.counts
GROUP BY m.query
