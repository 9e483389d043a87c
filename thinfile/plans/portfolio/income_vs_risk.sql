-- uses: filled(applicants), featured(filled_applicants)
SELECT applicant_id, income, heuristic_score FROM featured_filled_applicants
