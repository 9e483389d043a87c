-- uses: deciding_updates
SELECT
    applicant_id,
    updated_at AS deleted_at,
    (SELECT count(*) FROM applicants WHERE applicant_id = d.applicant_id) AS applicant_rows,
    (SELECT count(*) FROM applicant_updates WHERE applicant_id = d.applicant_id) AS update_rows,
    (SELECT count(*) FROM score_requests WHERE applicant_id = d.applicant_id) AS request_rows,
    (SELECT count(*) FROM prediction_history WHERE applicant_id = d.applicant_id)
        AS prediction_rows,
    (
        SELECT count(*) FROM loan_outcomes JOIN prediction_history USING (prediction_id)
        WHERE applicant_id = d.applicant_id
    ) AS outcome_rows
FROM deciding_updates AS d
WHERE is_deleted
