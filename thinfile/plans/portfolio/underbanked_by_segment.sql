-- uses: filled(applicants), featured(filled_applicants)
SELECT
    grouped_by,
    if(grouped_by IN ('both', 'location'), location_type, 'all') AS location_type,
    if(grouped_by IN ('both', 'occupation'), occupation, 'all') AS occupation,
    count(*) AS applicants,
    count(*) FILTER (is_underbanked = 1) AS underbanked,
    avg(is_underbanked) AS underbanked_share,
    avg(loan_repaid) FILTER (loan_repaid IN (0, 1) AND is_underbanked = 1)
        AS repaid_rate_underbanked,
    avg(loan_repaid) FILTER (loan_repaid IN (0, 1) AND is_underbanked = 0) AS repaid_rate_others
FROM (
    SELECT *, unnest(['both', 'location', 'occupation', 'total']) AS grouped_by
    FROM featured_filled_applicants
)
GROUP BY 1, 2, 3
