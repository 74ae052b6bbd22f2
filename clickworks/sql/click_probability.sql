-- Score of each candidate: rounded attractiveness times examination, 0.0 when unknown.
WITH q AS (
  SELECT request_id, candidates,
         CAST((336 * (('0x' || substr(md5(coalesce(text, '')), 1, 8))::BIGINT % 10000)
             + 1616 * (('0x' || substr(md5(coalesce(text, '')), 9, 8))::BIGINT % 10000)
             + 7296 * (('0x' || substr(md5(coalesce(text, '')), 17, 8))::BIGINT % 10000)
             + ('0x' || substr(md5(coalesce(text, '')), 25, 8))::BIGINT % 10000) % 10000 AS BIGINT) AS query
  FROM rank_requests
), numbered AS (
  SELECT request_id, query,
         CAST(generate_subscripts(coalesce(candidates, list_transform(range(0, 10), lambda i: query + i)), 1) AS BIGINT) AS rank,
         unnest(coalesce(candidates, list_transform(range(0, 10), lambda i: query + i))) AS resultId
  FROM q
), attr AS (
  SELECT DISTINCT query, resultId, attrNumerator, attrDenominator FROM attr_params
), scored AS (
  SELECT n.request_id, n.rank, n.query, n.resultId,
         CASE WHEN a.attrNumerator IS NULL OR a.attrDenominator IS NULL OR e.examNumerator IS NULL
                   OR e.examDenominator IS NULL OR a.attrNumerator = 0 OR e.examNumerator = 0 THEN 0.0
              ELSE CAST(printf('%.4f', (a.attrNumerator / a.attrDenominator) * (e.examNumerator / e.examDenominator)) AS DOUBLE)
         END AS score
  FROM numbered n
  LEFT JOIN attr a ON a.query = n.query AND a.resultId = n.resultId
  LEFT JOIN exam_params e ON CAST(e.rank AS BIGINT) = n.rank
)
SELECT request_id, rank, resultId, score FROM scored
