-- Default page of each request with text: ten consecutive ids from the query id.
WITH q AS (
  SELECT request_id,
         CAST((336 * (('0x' || substr(md5(text), 1, 8))::BIGINT % 10000)
             + 1616 * (('0x' || substr(md5(text), 9, 8))::BIGINT % 10000)
             + 7296 * (('0x' || substr(md5(text), 17, 8))::BIGINT % 10000)
             + ('0x' || substr(md5(text), 25, 8))::BIGINT % 10000) % 10000 AS BIGINT) AS query
  FROM rank_requests WHERE text IS NOT NULL
)
SELECT request_id, query, list_transform(range(0, 10), lambda i: query + i) AS candidates FROM q
