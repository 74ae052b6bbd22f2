-- Accepted posts: a JSON object with a truthy query and, if present, an array of
-- objects that each have resultId and clicked keys.
WITH p AS (
  SELECT post_id, body, CASE WHEN json_valid(body) THEN body END AS b FROM feedback_posts
), r AS (
  SELECT post_id,
    CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty_body'
         WHEN b IS NULL THEN 'invalid_json'
         WHEN json_type(b) <> 'OBJECT' THEN 'not_an_object'
         WHEN json_type(b, '$.query') IS NULL THEN 'falsy_query'
         WHEN NOT coalesce(CASE json_type(b, '$.query')
                WHEN 'NULL' THEN false
                WHEN 'BOOLEAN' THEN CAST(json_extract(b, '$.query') AS BOOLEAN)
                WHEN 'VARCHAR' THEN length(b->>'$.query') > 0
                WHEN 'ARRAY' THEN json_array_length(b, '$.query') > 0
                WHEN 'OBJECT' THEN len(json_keys(b, '$.query')) > 0
                ELSE coalesce(TRY_CAST(json_extract(b, '$.query') AS DOUBLE) <> 0, true) END, false) THEN 'falsy_query'
         WHEN json_type(b, '$.results') IS NOT NULL AND json_type(b, '$.results') <> 'ARRAY' THEN 'results_not_an_array'
         WHEN json_type(b, '$.results') = 'ARRAY'
              AND len(list_filter(json_extract(b, '$.results[*]'),
                    lambda e: json_type(e) <> 'OBJECT' OR json_type(e, '$.resultId') IS NULL OR json_type(e, '$.clicked') IS NULL)) > 0
              THEN 'bad_result_element'
    END AS reason
  FROM p
)
SELECT post_id, reason IS NULL AS accepted, reason FROM r
