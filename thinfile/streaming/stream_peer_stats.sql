-- uses: applicant_upsert, checked(applicant_upsert)
SELECT peer_kind, peer_value, count(*) AS population, avg(income) AS avg_income,
       avg(savings_ratio) AS avg_savings, avg(payment_delay_days) AS avg_delay
FROM (
    SELECT *, unnest(['location', 'occupation']) AS peer_kind,
           unnest([location_type, occupation]) AS peer_value
    FROM checked_applicant_upsert
    WHERE is_valid
)
GROUP BY peer_kind, peer_value
