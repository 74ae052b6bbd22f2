-- The model read back after saving it, including over its own path.
SELECT recordId, query, rank, resultId, attrNumerator, attrDenominator, examNumerator, examDenominator, clicked
FROM saved_model
