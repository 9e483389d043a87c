-- uses: checked(applicants), inputs_of(checked_applicants)
SELECT
    input_name,
    count(applicant_id) - count(number) - count(text) AS missing_rows,
    count(*) FILTER (list_contains(violations, input_name)) - missing_rows AS invalid_rows,
    count(applicant_id) - missing_rows - invalid_rows AS valid_rows,
    count(DISTINCT number) + count(DISTINCT text) AS distinct_values,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    stddev_pop(number) AS stddev_value
FROM (
    SELECT column_name AS input_name
    FROM (DESCRIBE SELECT * EXCLUDE (applicant_id, loan_repaid) FROM applicants)
)
LEFT JOIN inputs_of_checked_applicants USING (input_name)
GROUP BY input_name
