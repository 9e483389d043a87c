-- uses: checked(applicants)
-- Valid applicants with less income and worse payment habits.
SELECT * EXCLUDE (violations, is_valid) REPLACE (
    income * 82e-2 AS income,
    greatest(monthly_upi_transactions - 4, 0) AS monthly_upi_transactions,
    greatest(mobile_recharge_frequency - 1, 0) AS mobile_recharge_frequency,
    greatest(bill_payment_timeliness - 9e-2, 0) AS bill_payment_timeliness,
    greatest(savings_ratio - 6e-2, 0) AS savings_ratio,
    avg_transaction_amount + 140 AS avg_transaction_amount,
    spending_ratio + 9e-2 AS spending_ratio,
    payment_delay_days + 3e0 AS payment_delay_days
)
FROM checked_applicants
WHERE is_valid
