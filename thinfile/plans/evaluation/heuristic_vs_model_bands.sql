-- uses: scored(applicants)
SELECT
    CASE WHEN rounded < 40 THEN 'High Risk'
         WHEN rounded < 70 THEN 'Medium Risk'
         ELSE 'Low Risk' END AS heuristic_category,
    risk_category AS model_category,
    count(*) AS applicants,
    avg(rounded) AS avg_heuristic_score,
    avg(risk_score) AS avg_model_score,
    avg(loan_repaid) FILTER (loan_repaid IN (0, 1)) AS repaid_rate
FROM (SELECT *, round_even(heuristic_score * 100, 0) / 100 AS rounded FROM scored_applicants)
WHERE is_valid
GROUP BY heuristic_category, model_category
