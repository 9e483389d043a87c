-- uses: records, typed(records)
WITH cells AS (
    SELECT file_name, unnest(texts) AS cell, unnest(ints) AS as_int, unnest(doubles) AS as_double,
        unnest([
            'monthly_upi_transactions', 'avg_transaction_amount', 'bill_payment_timeliness',
            'mobile_recharge_frequency', 'age', 'location_type', 'income', 'occupation',
            'savings_ratio', 'spending_ratio', 'payment_delay_days', 'loan_repaid'
        ]) AS column_name
    FROM typed_records
    WHERE texts IS NOT NULL
)
SELECT
    file_name,
    column_name,
    count(*) - count(cell) AS empty_cells,
    count(as_int) AS int_cells,
    count(as_double) - count(as_int) AS double_cells,
    count(cell) - count(as_double) AS text_cells,
    CASE WHEN text_cells > 0 OR count(cell) = 0 THEN 'string'
         WHEN double_cells > 0 THEN 'double'
         ELSE 'int' END AS inferred_type,
    CASE WHEN column_name IN ('location_type', 'occupation') THEN true
         WHEN column_name IN ('monthly_upi_transactions', 'mobile_recharge_frequency', 'age',
                              'payment_delay_days', 'loan_repaid')
         THEN text_cells + double_cells = 0
         ELSE text_cells = 0 END AS fits_schema
FROM cells
GROUP BY file_name, column_name
