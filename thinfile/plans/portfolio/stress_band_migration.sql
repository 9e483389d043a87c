-- uses: scored(applicants), stressed, scored(stressed)
SELECT
    base.location_type,
    base.risk_category AS base_category,
    worse.risk_category AS stressed_category,
    count(*) AS applicants,
    count(*) / sum(count(*)) OVER (PARTITION BY base.location_type, base.risk_category) AS share,
    avg(base.risk_score) AS avg_base_score,
    avg(worse.risk_score) AS avg_stressed_score
FROM scored_applicants AS base JOIN scored_stressed AS worse USING (applicant_id)
GROUP BY 1, 2, 3
