-- uses: records, typed(records)
SELECT
    applicant_id, file_name, line_no,
    if(texts IS NULL, 'malformed', 'loaded') AS status,
    CAST(list_count(texts) - list_count(list_select(texts, [6, 8]))
        - list_count(list_select(ints, [1, 4, 5, 11, 12]))
        - list_count(list_select(doubles, [2, 3, 7, 9, 10])) AS INTEGER) AS bad_cells,
    monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
    mobile_recharge_frequency, age, location_type, income, occupation,
    savings_ratio, spending_ratio, payment_delay_days, loan_repaid
FROM typed_records
