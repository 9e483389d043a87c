SELECT DISTINCT
    outcome_id, prediction_id, model_version, loan_repaid,
    CAST((epoch_us(reported_at) - epoch_us(created_at)) // 86400000000 AS INTEGER)
        AS days_to_report,
    if(isnan(logged_probability), NULL, CAST(logged_probability > 0.5 AS INTEGER)) AS predicted,
    predicted = loan_repaid AS is_correct
FROM loan_outcomes JOIN prediction_history USING (prediction_id)
WHERE loan_repaid IN (0, 1)
  AND epoch_us(reported_at) - epoch_us(created_at) BETWEEN 0 AND 180 * 86400000000
