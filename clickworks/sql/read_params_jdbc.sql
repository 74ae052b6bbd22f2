-- The published attractiveness table as stored.
SELECT query, resultId, attrNumerator, attrDenominator FROM attr_params
