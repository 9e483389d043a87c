-- uses: filled(applicants), featured(filled_applicants)
SELECT * EXCLUDE (filled_inputs, heuristic_score), filled_inputs
FROM featured_filled_applicants
