-- Rows with exact lower medians and default texts in their gaps.
WITH gaps AS (
    SELECT * REPLACE (
        if(isfinite(avg_transaction_amount), avg_transaction_amount, NULL)
            AS avg_transaction_amount,
        if(isfinite(bill_payment_timeliness), bill_payment_timeliness, NULL)
            AS bill_payment_timeliness,
        if(isfinite(income), income, NULL) AS income,
        if(isfinite(savings_ratio), savings_ratio, NULL) AS savings_ratio,
        if(isfinite(spending_ratio), spending_ratio, NULL) AS spending_ratio
    )
    FROM {rows}
),
fills AS (
    SELECT
        quantile_disc(COLUMNS(* EXCLUDE (location_type, occupation)), 0.5),
        'rural' AS location_type,
        'gig_worker' AS occupation
    FROM gaps
)
SELECT
    g.applicant_id,
    coalesce(g.monthly_upi_transactions, f.monthly_upi_transactions) AS monthly_upi_transactions,
    coalesce(g.avg_transaction_amount, f.avg_transaction_amount) AS avg_transaction_amount,
    coalesce(g.bill_payment_timeliness, f.bill_payment_timeliness) AS bill_payment_timeliness,
    coalesce(g.mobile_recharge_frequency, f.mobile_recharge_frequency)
        AS mobile_recharge_frequency,
    coalesce(g.age, f.age) AS age,
    coalesce(g.location_type, f.location_type) AS location_type,
    coalesce(g.income, f.income) AS income,
    coalesce(g.occupation, f.occupation) AS occupation,
    coalesce(g.savings_ratio, f.savings_ratio) AS savings_ratio,
    coalesce(g.spending_ratio, f.spending_ratio) AS spending_ratio,
    coalesce(g.payment_delay_days, f.payment_delay_days) AS payment_delay_days,
    g.loan_repaid,
    list_filter([
        if(g.monthly_upi_transactions IS NULL AND f.monthly_upi_transactions IS NOT NULL,
           'monthly_upi_transactions', NULL),
        if(g.avg_transaction_amount IS NULL AND f.avg_transaction_amount IS NOT NULL,
           'avg_transaction_amount', NULL),
        if(g.bill_payment_timeliness IS NULL AND f.bill_payment_timeliness IS NOT NULL,
           'bill_payment_timeliness', NULL),
        if(g.mobile_recharge_frequency IS NULL AND f.mobile_recharge_frequency IS NOT NULL,
           'mobile_recharge_frequency', NULL),
        if(g.age IS NULL AND f.age IS NOT NULL, 'age', NULL),
        if(g.location_type IS NULL AND f.location_type IS NOT NULL, 'location_type', NULL),
        if(g.income IS NULL AND f.income IS NOT NULL, 'income', NULL),
        if(g.occupation IS NULL AND f.occupation IS NOT NULL, 'occupation', NULL),
        if(g.savings_ratio IS NULL AND f.savings_ratio IS NOT NULL, 'savings_ratio', NULL),
        if(g.spending_ratio IS NULL AND f.spending_ratio IS NOT NULL, 'spending_ratio', NULL),
        if(g.payment_delay_days IS NULL AND f.payment_delay_days IS NOT NULL,
           'payment_delay_days', NULL)
    ], lambda input_name: input_name IS NOT NULL) AS filled_inputs
FROM gaps AS g, fills AS f
