-- uses: uploads, typed(uploads), scored(typed_uploads)
SELECT
    upload_id,
    row_number() OVER (PARTITION BY upload_id ORDER BY line_no)::INTEGER AS row_no,
    'scored_customers.csv' AS file_name,
    header || [name FOR name IN results IF NOT list_contains(header, name)] AS column_names,
    [
        cells[n] FOR n IN generate_series(1, len(header)) IF NOT list_contains(results, header[n])
    ] AS cells,
    probability_of_repayment, risk_score, risk_category
FROM (
    SELECT *, ['probability_of_repayment', 'risk_score', 'risk_category'] AS results
    FROM scored_typed_uploads
    WHERE is_valid
)
