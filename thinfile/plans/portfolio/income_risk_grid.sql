-- uses: filled(applicants), featured(filled_applicants)
SELECT
    CAST(floor(income / 5000) AS BIGINT) AS income_bin,
    CAST(least(floor(heuristic_score / 5), 19) AS INTEGER) AS score_bin,
    count(*) AS applicants,
    avg(loan_repaid) FILTER (loan_repaid IN (0, 1)) AS repaid_rate
FROM featured_filled_applicants
WHERE heuristic_score IS NOT NULL
GROUP BY income_bin, score_bin
