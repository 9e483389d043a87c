-- Rows with the names of their inputs that are not valid.
SELECT *, len(violations) = 0 AS is_valid
FROM (
    SELECT *, list_filter([
        if(monthly_upi_transactions >= 0, NULL, 'monthly_upi_transactions'),
        if(isfinite(avg_transaction_amount) AND avg_transaction_amount >= 0,
           NULL, 'avg_transaction_amount'),
        if(isfinite(bill_payment_timeliness) AND bill_payment_timeliness BETWEEN 0 AND 1,
           NULL, 'bill_payment_timeliness'),
        if(mobile_recharge_frequency >= 0, NULL, 'mobile_recharge_frequency'),
        if(age BETWEEN 18 AND 100, NULL, 'age'),
        if(location_type IN ('urban', 'rural'), NULL, 'location_type'),
        if(isfinite(income) AND income >= 0, NULL, 'income'),
        if(occupation IS NOT NULL, NULL, 'occupation'),
        if(isfinite(savings_ratio) AND savings_ratio BETWEEN 0 AND 1, NULL, 'savings_ratio'),
        if(isfinite(spending_ratio) AND spending_ratio >= 0, NULL, 'spending_ratio'),
        if(payment_delay_days >= 0, NULL, 'payment_delay_days')
    ], lambda input_name: input_name IS NOT NULL) AS violations
    FROM {rows}
)
