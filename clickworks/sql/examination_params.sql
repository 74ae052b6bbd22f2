-- Examination table of a trained model (values are equal within a rank).
SELECT rank, max(examNumerator) AS examNumerator, max(examDenominator) AS examDenominator
FROM saved_model GROUP BY rank
