-- uses: filled(applicants), featured(filled_applicants)
SELECT location_type, count(*) AS applicants, avg(heuristic_score) AS avg_heuristic_score
FROM featured_filled_applicants
GROUP BY location_type
