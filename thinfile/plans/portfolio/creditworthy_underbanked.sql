-- uses: scored(applicants)
SELECT applicant_id, location_type, occupation, risk_score, risk_category,
       row_number() OVER (PARTITION BY location_type ORDER BY risk_score DESC, applicant_id)
           AS outreach_rank
FROM scored_applicants
WHERE is_underbanked = 1 AND risk_score >= 40
