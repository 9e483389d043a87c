-- uses: scored(applicants)
WITH RECURSIVE term_values AS MATERIALIZED (
    SELECT applicant_id, unnest(map_keys(term_values)) AS term, unnest(map_values(term_values)) AS x
    FROM scored_applicants
    WHERE is_valid
),
walks AS (
    SELECT applicant_id, model_name, tree_no, node_no
    FROM scored_applicants, model_nodes
    WHERE is_valid AND node_no = 1
    UNION ALL
    SELECT applicant_id, model_name, tree_no, 2 * node_no + if(coalesce(x, 0) <= node_value, 0, 1)
    FROM walks
    JOIN model_nodes USING (model_name, tree_no, node_no)
    LEFT JOIN term_values USING (applicant_id, term)
    WHERE term <> 'leaf'
)
SELECT
    applicant_id,
    model_name,
    if(model_name = 'random_forest', avg(node_value), 1 / (1 + exp(-sum(node_value))))
        AS probability,
    CASE WHEN round_even(probability * 10000, 0) < 4000 THEN 'High Risk'
         WHEN round_even(probability * 10000, 0) < 7000 THEN 'Medium Risk'
         ELSE 'Low Risk' END AS risk_category
FROM walks JOIN model_nodes USING (model_name, tree_no, node_no)
WHERE term = 'leaf'
GROUP BY applicant_id, model_name
