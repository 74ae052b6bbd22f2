-- Attractiveness table of a trained model (values are equal within a pair).
SELECT query, resultId, max(attrNumerator) AS attrNumerator, max(attrDenominator) AS attrDenominator
FROM saved_model GROUP BY query, resultId
