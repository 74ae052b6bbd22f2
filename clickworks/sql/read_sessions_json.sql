-- Lenient decode of each line that is a JSON object: wrongly typed members become null.
WITH m AS (
  SELECT msg_offset, value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM session_messages
)
SELECT msg_offset,
       CASE WHEN json_type(v, '$.query') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.query') AS BIGINT) END AS query,
       CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN v->>'$.timestamp'
            WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.timestamp') AS VARCHAR) END AS timestamp,
       CASE WHEN json_type(v, '$.results') = 'ARRAY' THEN CAST(list_transform(json_extract(v, '$.results[*]'), lambda e:
            CASE WHEN json_type(e) = 'NULL' THEN NULL ELSE {
              'resultId': CASE WHEN json_type(e, '$.resultId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.resultId') AS BIGINT) END,
              'clicked': CASE WHEN json_type(e, '$.clicked') = 'BOOLEAN' THEN CAST(json_extract(e, '$.clicked') AS BOOLEAN) END} END)
            AS STRUCT(resultId BIGINT, clicked BOOLEAN)[]) END AS results
FROM m WHERE v IS NOT NULL
