SELECT
    applicant_id,
    min(applicant_id) OVER copies AS first_applicant_id,
    count(*) OVER copies AS entries,
    count(DISTINCT loan_repaid) FILTER (loan_repaid IN (0, 1)) OVER copies = 2 AS labels_conflict
FROM (
    SELECT *, [location_type, occupation] AS texts, [if(isfinite(x), x, NULL) FOR x IN [
        monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
        mobile_recharge_frequency, age, income, savings_ratio, spending_ratio, payment_delay_days
    ]] AS numbers
    FROM applicants
)
WHERE list_count(numbers) + list_count(texts) >= 8
WINDOW copies AS (PARTITION BY numbers, texts)
QUALIFY entries > 1
