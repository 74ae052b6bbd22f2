-- Posterior that each saved impression's rank was examined.
SELECT recordId, rank, query, resultId, clicked,
       CASE WHEN clicked THEN 1.0 ELSE
         (1 - attrNumerator / attrDenominator) * (examNumerator / examDenominator)
         / (1 - (attrNumerator / attrDenominator) * (examNumerator / examDenominator)) END AS posterior
FROM saved_model
