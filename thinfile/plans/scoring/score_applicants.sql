-- uses: scored(applicants)
SELECT applicant_id, violations, probability_of_repayment, risk_score, risk_category
FROM scored_applicants
