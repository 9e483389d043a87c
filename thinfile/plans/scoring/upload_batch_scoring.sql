-- uses: uploads, typed(uploads), scored(typed_uploads)
SELECT
    upload_id, line_no,
    monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
    mobile_recharge_frequency, age, location_type, income, occupation,
    savings_ratio, spending_ratio, payment_delay_days,
    [
        header[n] || '=' || cells[n] FOR n IN generate_series(1, len(header))
        IF NOT list_contains(inputs, header[n]) OR list_position(header, header[n]) < n
    ] AS extra_cells,
    probability_of_repayment, risk_score, risk_category
FROM scored_typed_uploads
WHERE is_valid
