-- uses: records, typed(records)
-- The records of the raw drops, in the shape of the applicants table.
SELECT
    applicant_id,
    monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
    mobile_recharge_frequency, age, location_type, income, occupation,
    savings_ratio, spending_ratio, payment_delay_days, loan_repaid
FROM typed_records
WHERE texts IS NOT NULL
