-- Each usable click with the latest earlier query line of its file and session.
WITH lines AS (
  SELECT line_id, log_file,
         string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS fields
  FROM log_lines
), typed AS (
  SELECT line_id, log_file, fields,
         CASE WHEN list_contains(fields, 'Q') THEN 'query'
              WHEN list_contains(fields, 'C') THEN 'click' ELSE 'other' END AS kind
  FROM lines
), queries AS (
  SELECT line_id, log_file, fields,
         CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS query,
         fields[6:] AS tail
  FROM typed WHERE kind = 'query'
), parsed AS (
  SELECT line_id, log_file, fields,
         query IS NOT NULL
           AND len(list_filter(tail, lambda x: NOT coalesce(regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))) = 0 AS valid,
         query, tail
  FROM queries
), clicks AS (
  SELECT line_id, log_file, fields[1] AS session,
         CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS resultId
  FROM typed WHERE kind = 'click'
), attached AS (
  SELECT click_line_id, query_line_id, resultId FROM (
    SELECT line_id AS click_line_id, kind, resultId,
           last_value(CASE WHEN kind = 'query' THEN line_id END IGNORE NULLS) OVER (
             PARTITION BY log_file, fields[1] ORDER BY line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS query_line_id
    FROM (SELECT t.line_id, t.log_file, t.fields, t.kind, c.resultId
          FROM typed t LEFT JOIN clicks c ON c.line_id = t.line_id
          WHERE t.kind IN ('query', 'click'))
  ) WHERE kind = 'click' AND resultId IS NOT NULL AND query_line_id IS NOT NULL
), hits AS (
  SELECT query_line_id AS line_id, list(DISTINCT resultId) AS ids FROM attached GROUP BY query_line_id
), marked AS (
  SELECT p.line_id, p.query,
         list_transform(p.tail, lambda x: {'resultId': CAST(x AS BIGINT),
                                            'clicked': coalesce(list_contains(h.ids, CAST(x AS BIGINT)), false)}) AS results
  FROM parsed p LEFT JOIN hits h ON h.line_id = p.line_id
  WHERE p.valid
)
SELECT click_line_id, query_line_id, resultId FROM attached
