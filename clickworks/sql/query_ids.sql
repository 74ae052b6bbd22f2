-- MD5 of the text as an unsigned 128-bit integer modulo 10000, from four 32-bit words.
SELECT request_id, text,
       CAST((336 * (('0x' || substr(md5(text), 1, 8))::BIGINT % 10000)
           + 1616 * (('0x' || substr(md5(text), 9, 8))::BIGINT % 10000)
           + 7296 * (('0x' || substr(md5(text), 17, 8))::BIGINT % 10000)
           + ('0x' || substr(md5(text), 25, 8))::BIGINT % 10000) % 10000 AS BIGINT) AS query
FROM rank_requests
