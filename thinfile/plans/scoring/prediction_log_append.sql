-- uses: logged_predictions, requests, typed(requests), scored(typed_requests)
SELECT
    'history' AS origin, prediction_id AS source_id, prediction_id, created_at,
    monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
    mobile_recharge_frequency, age, location_type, income, occupation,
    savings_ratio, spending_ratio, payment_delay_days,
    round_even(clipped * 10000, 0) / 10000 AS probability_of_repayment,
    old_score AS risk_score,
    old_category AS risk_category
FROM logged_predictions
UNION ALL
SELECT
    'request', request_id,
    (SELECT coalesce(max(prediction_id), 0) FROM prediction_history)
        + row_number() OVER (ORDER BY request_id),
    received_at,
    monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
    mobile_recharge_frequency, age, location_type, income, occupation,
    savings_ratio, spending_ratio, payment_delay_days,
    probability_of_repayment, risk_score, risk_category
FROM scored_typed_requests
WHERE is_valid
