-- Rank and count of each changelog record, null unless both are JSON integers.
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
SELECT msg_offset, CASE WHEN c IS NOT NULL THEN r END AS rank, CASE WHEN r IS NOT NULL THEN c END AS count FROM d
