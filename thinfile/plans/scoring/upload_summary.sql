-- uses: uploads, typed(uploads), checked(typed_uploads)
SELECT
    upload_id,
    any_value([name FOR name IN inputs IF NOT coalesce(list_contains(header, name), false)])
        AS missing_inputs,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND texts IS NULL) AS malformed_lines,
    count(*) FILTER (texts IS NOT NULL AND NOT is_valid) AS invalid_lines,
    count(*) FILTER (is_valid) AS accepted_lines
FROM checked_typed_uploads
GROUP BY upload_id
