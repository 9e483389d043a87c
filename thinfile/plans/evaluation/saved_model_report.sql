-- uses: scored(applicants), score_with_tree_models
WITH models AS (
    SELECT unnest(['logistic_regression', 'random_forest', 'boosted_trees']) AS model_name,
           unnest(range(3)) AS preference
),
predictions AS (
    SELECT model_name, probability > 0.5 AS predicted, loan_repaid
    FROM score_with_tree_models JOIN applicants USING (applicant_id)
    UNION ALL
    SELECT 'logistic_regression', probability > 0.5, loan_repaid FROM scored_applicants
)
SELECT
    model_name,
    count(*) FILTER (predicted AND loan_repaid = 1) AS tp,
    count(*) FILTER (predicted AND loan_repaid = 0) AS fp,
    count(*) FILTER (NOT predicted AND loan_repaid = 1) AS fn,
    count(*) FILTER (NOT predicted AND loan_repaid = 0) AS tn,
    if(tp + tn = 0, 0, (tp + tn) / (tp + fp + fn + tn)) AS accuracy,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    row_number() OVER (ORDER BY f1 DESC, preference) = 1 AS is_best
FROM models LEFT JOIN predictions USING (model_name)
GROUP BY model_name, preference
