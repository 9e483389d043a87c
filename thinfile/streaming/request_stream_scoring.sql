-- uses: requests, typed(requests), scored(typed_requests)
SELECT
    request_id, received_at AS created_at,
    monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
    mobile_recharge_frequency, age, location_type, income, occupation,
    savings_ratio, spending_ratio, payment_delay_days,
    probability_of_repayment, risk_score, risk_category
FROM scored_typed_requests
WHERE is_valid
