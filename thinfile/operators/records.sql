-- uses: split(applicant_lines)
-- Raw lines other than empty and header lines; `texts` is null unless the line is a record.
SELECT
    line_id AS applicant_id,
    file_name,
    line_no,
    if(len(cells) = 12, [nullif(cell, '') FOR cell IN cells], NULL) AS texts
FROM split_applicant_lines
WHERE csv_line NOT IN ('', concat_ws(',',
    'monthly_upi_transactions', 'avg_transaction_amount', 'bill_payment_timeliness',
    'mobile_recharge_frequency', 'age', 'location_type', 'income', 'occupation',
    'savings_ratio', 'spending_ratio', 'payment_delay_days', 'loan_repaid'))
