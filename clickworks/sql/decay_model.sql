-- Numerators shrunk by the default decay 0.95 before retraining.
SELECT recordId, query, rank, resultId, attrNumerator * 0.95 AS attrNumerator, attrDenominator,
       examNumerator * 0.95 AS examNumerator, examDenominator, clicked
FROM saved_model
