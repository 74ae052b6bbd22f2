-- Clicked positions of decodable messages, numbered in the full page.
WITH m AS (
  SELECT msg_offset, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM session_messages
), f AS (
  SELECT msg_offset, v, json_extract(v, '$.query') AS jq,
         CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN v->>'$.timestamp' END AS ts,
         CASE WHEN json_type(v, '$.results') = 'ARRAY' THEN json_extract(v, '$.results[*]') END AS els
  FROM m
), d AS (
  SELECT msg_offset, v, ts,
         CASE json_type(jq) WHEN 'BIGINT' THEN TRY_CAST(jq AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(jq AS BIGINT)
       WHEN 'DOUBLE' THEN CASE WHEN CAST(jq AS DOUBLE) = floor(CAST(jq AS DOUBLE)) AND abs(CAST(jq AS DOUBLE)) < 9.2e18 THEN CAST(CAST(jq AS DOUBLE) AS BIGINT) END
       WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(jq->>'$', '-?[0-9]+') THEN TRY_CAST(jq->>'$' AS BIGINT) END END AS query,
         CAST(list_transform(els, lambda e: {'resultId': CASE json_type(json_extract(e, '$.resultId')) WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$.resultId') AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$.resultId') AS BIGINT)
       WHEN 'DOUBLE' THEN CASE WHEN CAST(json_extract(e, '$.resultId') AS DOUBLE) = floor(CAST(json_extract(e, '$.resultId') AS DOUBLE)) AND abs(CAST(json_extract(e, '$.resultId') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(json_extract(e, '$.resultId') AS DOUBLE) AS BIGINT) END
       WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract(e, '$.resultId')->>'$', '-?[0-9]+') THEN TRY_CAST(json_extract(e, '$.resultId')->>'$' AS BIGINT) END END,
           'clicked': CASE WHEN json_type(e, '$.clicked') = 'BOOLEAN' THEN CAST(json_extract(e, '$.clicked') AS BOOLEAN) END})
           AS STRUCT(resultId BIGINT, clicked BOOLEAN)[]) AS results
  FROM f
), decoded AS (
  SELECT msg_offset, coalesce(v IS NOT NULL AND query IS NOT NULL AND ts IS NOT NULL AND results IS NOT NULL
         AND len(list_filter(results, lambda r: r.resultId IS NULL OR r.clicked IS NULL)) = 0, false) AS ok,
         query, ts, results
  FROM d
), clicked AS (
  SELECT msg_offset, rank, r.clicked AS clicked FROM (
    SELECT msg_offset, CAST(generate_subscripts(results, 1) AS BIGINT) AS rank, unnest(results) AS r
    FROM decoded WHERE ok)
  WHERE r.clicked
)
SELECT msg_offset, rank, clicked FROM clicked
