-- Impressions, clicks and click-through rate per rank over usable archived sessions.
WITH imp AS (
  SELECT CAST(generate_subscripts(results, 1) AS BIGINT) AS rank, unnest(results).clicked AS clicked
  FROM search_sessions
  WHERE results IS NOT NULL
    AND len(list_filter(results, lambda x: x IS NULL OR x.resultId IS NULL OR x.clicked IS NULL)) = 0
)
SELECT rank, CAST(count(*) AS BIGINT) AS impressions, CAST(sum(CASE WHEN clicked THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN clicked THEN 1 ELSE 0 END) / count(*) AS ctr
FROM imp GROUP BY rank
