-- uses: logged_predictions
-- Past predictions with a usable probability p and the outcome of their latest decided report.
SELECT prediction_id, log_month, coalesce(model_version, 'unknown') AS model_version,
       logged_probability AS p, old_category AS risk_category, loan_repaid AS outcome, reported_at
FROM logged_predictions JOIN loan_outcomes USING (prediction_id)
WHERE loan_repaid IN (0, 1) AND isfinite(logged_probability) AND logged_probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY prediction_id ORDER BY reported_at DESC, outcome_id DESC
) = 1
