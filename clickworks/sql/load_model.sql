-- The saved model as stored.
SELECT recordId, query, rank, resultId, attrNumerator, attrDenominator, examNumerator, examDenominator, clicked
FROM saved_model
