-- Each rule's validity and the first failing check: missing field, probability, count.
SELECT name, reason IS NULL AS valid, reason FROM (
  SELECT name,
         CASE WHEN len(list_filter(click_probabilities, lambda c: c IS NULL OR c.probability IS NULL OR c.positions IS NULL)) > 0 THEN 'missing_field'
              WHEN len(list_filter(click_probabilities, lambda c: NOT (c.probability > 0 AND c.probability <= 100))) > 0 THEN 'probability_out_of_range'
              WHEN len(list_filter(click_probabilities, lambda c: c.count IS NOT NULL AND (c.count < 0 OR c.count > len(c.positions)))) > 0 THEN 'count_exceeds_positions'
         END AS reason
  FROM click_rules
)
