-- Current totals: per rank the decodable record with the highest offset.
WITH d AS (
  SELECT msg_offset,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND json_type(value, '$.rank') IN ('BIGINT', 'UBIGINT') AND json_type(value, '$.count') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(value, '$.rank') AS BIGINT) END AS r,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND json_type(value, '$.rank') IN ('BIGINT', 'UBIGINT') AND json_type(value, '$.count') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(value, '$.count') AS BIGINT) END AS c
  FROM rank_changelog
)
SELECT r AS rank, arg_max(c, msg_offset) AS count FROM d WHERE r IS NOT NULL AND c IS NOT NULL GROUP BY r
