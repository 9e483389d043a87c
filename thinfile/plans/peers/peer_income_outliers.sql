WITH earners AS (
    SELECT applicant_id, coalesce(location_type, 'rural') AS location_type,
           coalesce(occupation, 'gig_worker') AS occupation, income
    FROM applicants
    WHERE isfinite(income)
),
quartiles AS (
    SELECT location_type, occupation,
           list(income ORDER BY income)[CAST(ceil(count(*) / 4) AS BIGINT)] AS q1,
           list(income ORDER BY income)[CAST(ceil(3 * count(*) / 4) AS BIGINT)] AS q3,
           count(*) AS peers
    FROM earners
    GROUP BY location_type, occupation
)
SELECT *, if(income < q1, 'low', 'high') AS direction
FROM earners JOIN quartiles USING (location_type, occupation)
WHERE income NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
