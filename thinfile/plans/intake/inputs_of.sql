-- One row per row and input, with a finite `number` or a `text` as the input's value.
SELECT
    * EXCLUDE (value),
    if(isfinite(value), value, NULL) AS number,
    CASE input_name WHEN 'location_type' THEN location_type
                    WHEN 'occupation' THEN occupation END AS text
FROM (
    SELECT
        *,
        unnest([
            'monthly_upi_transactions', 'avg_transaction_amount', 'bill_payment_timeliness',
            'mobile_recharge_frequency', 'age', 'location_type', 'income', 'occupation',
            'savings_ratio', 'spending_ratio', 'payment_delay_days'
        ]) AS input_name,
        unnest([
            monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
            mobile_recharge_frequency, age, NULL, income, NULL,
            savings_ratio, spending_ratio, payment_delay_days
        ]) AS value
    FROM {rows}
)
