-- uses: filled(applicants), featured(filled_applicants)
WITH training AS (
    SELECT * FROM filled_applicants WHERE loan_repaid IN (0, 1)
),
entries AS (
    SELECT applicant_id, loan_repaid, unnest(range(12)) AS slot, unnest([
        monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
        mobile_recharge_frequency, age, income, savings_ratio, spending_ratio, payment_delay_days,
        digital_activity_score, financial_discipline_score, is_underbanked
    ]) AS x
    FROM featured_filled_applicants
),
scaling AS (
    SELECT slot, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM entries
    WHERE loan_repaid IN (0, 1)
    GROUP BY slot
),
vectors AS (
    SELECT applicant_id, list((x - center) / spread ORDER BY slot) AS scaled
    FROM entries LEFT JOIN scaling USING (slot)
    GROUP BY applicant_id
),
locations AS (
    SELECT location_type, 11 + row_number() OVER (ORDER BY location_type) AS slot
    FROM training
    GROUP BY location_type
),
occupations AS (
    SELECT occupation,
           (SELECT max(slot) FROM locations) + row_number() OVER (ORDER BY occupation) AS slot
    FROM training
    GROUP BY occupation
),
weights AS (
    SELECT loan_repaid, sum(count(*)) OVER () / (2 * count(*)) AS class_weight
    FROM training
    GROUP BY loan_repaid
)
SELECT
    applicant_id,
    scaled,
    CAST(locations.slot AS INTEGER) AS location_slot,
    CAST(occupations.slot AS INTEGER) AS occupation_slot,
    CAST(12 + (SELECT count(*) FROM locations) + (SELECT count(*) FROM occupations) AS INTEGER)
        AS width,
    class_weight
FROM filled_applicants
JOIN vectors USING (applicant_id)
LEFT JOIN locations USING (location_type)
LEFT JOIN occupations USING (occupation)
LEFT JOIN weights USING (loan_repaid)
