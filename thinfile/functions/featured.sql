-- Rows with their derived features, repayment signal and model-free score.
SELECT
    *,
    monthly_upi_transactions * avg_transaction_amount / 1000 AS digital_activity_score,
    (bill_payment_timeliness + savings_ratio) / 2 AS financial_discipline_score,
    35e-3 * monthly_upi_transactions + 1e-5 * income + 135e-2 * bill_payment_timeliness
        + 11e-1 * savings_ratio - 85e-2 * spending_ratio - 4e-2 * payment_delay_days
        AS repayment_signal,
    if(monthly_upi_transactions < 8, 1, 0) AS is_underbanked,
    100 / (1 + exp(18e-1 - repayment_signal)) AS heuristic_score
FROM {rows}
