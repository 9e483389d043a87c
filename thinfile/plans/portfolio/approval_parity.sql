-- uses: scored(applicants)
SELECT
    attribute, segment,
    count(*) AS applicants,
    avg(approved) AS approval_rate,
    avg(approved) / nullif(max(avg(approved)) OVER (PARTITION BY attribute), 0) AS parity_ratio,
    avg(approved) FILTER (loan_repaid = 1) AS repaid_approval_rate,
    avg(approved) FILTER (loan_repaid = 0) AS defaulted_approval_rate
FROM (
    SELECT
        if(risk_score >= 40, 1, 0) AS approved,
        loan_repaid,
        unnest(['location', 'banking', 'age']) AS attribute,
        unnest([location_type, if(is_underbanked = 1, 'underbanked', 'banked'),
                CAST(age // 10 * 10 AS VARCHAR)]) AS segment
    FROM scored_applicants
    WHERE is_valid
)
GROUP BY attribute, segment
