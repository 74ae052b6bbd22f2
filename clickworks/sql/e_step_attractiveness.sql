-- Posterior that each saved impression's result was attractive.
SELECT recordId, rank, query, resultId, clicked,
       CASE WHEN clicked THEN 1.0 ELSE
         (1 - examNumerator / examDenominator) * (attrNumerator / attrDenominator)
         / (1 - (attrNumerator / attrDenominator) * (examNumerator / examDenominator)) END AS posterior
FROM saved_model
