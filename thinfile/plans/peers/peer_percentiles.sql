-- uses: checked(applicants)
SELECT
    applicant_id,
    count(*) OVER peer_group AS peers,
    cume_dist() OVER (peer_group ORDER BY income) AS income_percentile,
    cume_dist() OVER (peer_group ORDER BY savings_ratio) AS savings_percentile,
    cume_dist() OVER (peer_group ORDER BY payment_delay_days) AS delay_percentile
FROM checked_applicants
WHERE is_valid
WINDOW peer_group AS (PARTITION BY location_type, occupation)
