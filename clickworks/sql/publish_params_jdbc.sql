-- The attractiveness table read back after publishing a saved model twice.
SELECT query, resultId, max(attrNumerator) AS attrNumerator, max(attrDenominator) AS attrDenominator
FROM saved_model GROUP BY query, resultId
