SELECT
    prediction_id,
    logged.applicant_id,
    CASE WHEN is_deleted THEN 'deleted'
         WHEN NOT is_deleted THEN 'updated'
         WHEN on_file.applicant_id IS NOT NULL THEN 'original'
         ELSE 'unknown' END AS record_state,
    update_id,
    if(isfinite(logged.income), logged.income, NULL) AS declared_income,
    CASE WHEN record_state = 'updated' AND isfinite(version.income) THEN version.income
         WHEN record_state = 'original' AND isfinite(on_file.income) THEN on_file.income
         END AS recorded_income,
    if(recorded_income > 0, declared_income / recorded_income, NULL) AS income_ratio
FROM prediction_history AS logged
LEFT JOIN applicants AS on_file ON on_file.applicant_id = logged.applicant_id
LEFT JOIN applicant_updates AS version
    ON version.applicant_id = logged.applicant_id AND updated_at <= created_at
WHERE logged.applicant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY updated_at DESC, update_id DESC) = 1
