-- uses: scored(applicants)
SELECT
    applicant_id,
    CAST(row_number() OVER (PARTITION BY applicant_id ORDER BY contribution, term) AS INTEGER)
        AS reason_rank,
    term, contribution, risk_score
FROM (
    SELECT applicant_id, risk_score, term,
           weight * (coalesce(term_values[term], 0) - center) / spread AS contribution
    FROM scored_applicants, model_terms
    WHERE risk_score < 70 AND term <> 'intercept'
)
WHERE contribution < 0
QUALIFY reason_rank <= 3
