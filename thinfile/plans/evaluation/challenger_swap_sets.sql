-- uses: scored(applicants), score_with_tree_models
SELECT
    location_type, champion_approves, challenger_approves,
    count(*) AS applicants,
    count(*) FILTER (is_underbanked = 1) AS underbanked,
    avg(loan_repaid) FILTER (loan_repaid IN (0, 1)) AS repaid_rate
FROM (
    SELECT
        location_type, is_underbanked, loan_repaid,
        risk_score >= 40 AS champion_approves,
        row_number() OVER (ORDER BY round_even(trees.probability * 10000, 0) DESC, applicant_id)
            <= count(*) FILTER (risk_score >= 40) OVER () AS challenger_approves
    FROM scored_applicants JOIN score_with_tree_models AS trees USING (applicant_id)
    WHERE model_name = 'boosted_trees'
)
GROUP BY 1, 2, 3
