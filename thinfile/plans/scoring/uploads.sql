-- uses: split(upload_lines)
-- Distinct uploaded lines with their header, and the texts of the inputs if the line fits it.
WITH headers AS (
    SELECT DISTINCT upload_id, cells AS header FROM split_upload_lines WHERE line_no = 1
),
lines AS (
    SELECT DISTINCT *, [
        'monthly_upi_transactions', 'avg_transaction_amount', 'bill_payment_timeliness',
        'mobile_recharge_frequency', 'age', 'location_type', 'income', 'occupation',
        'savings_ratio', 'spending_ratio', 'payment_delay_days'
    ] AS inputs
    FROM split_upload_lines LEFT JOIN headers USING (upload_id)
)
SELECT
    *,
    line_no > 1 AND csv_line <> '' AS is_data,
    if(is_data AND len(cells) = len(header),
       [nullif(cells[list_position(header, name)], '') FOR name IN inputs], NULL) AS texts
FROM lines
