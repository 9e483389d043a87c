-- Past predictions with the score and band of their logged probability.
SELECT
    *,
    CAST(make_timestamp(epoch_us(created_at)) AS DATE) AS log_day,
    CAST(date_trunc('month', log_day) AS DATE) AS log_month,
    if(NOT isnan(logged_probability), least(greatest(logged_probability, 0), 1), NULL) AS clipped,
    round_even(clipped * 100 * 100, 0) / 100 AS old_score,
    CASE WHEN old_score < 40 THEN 'High Risk'
         WHEN old_score < 70 THEN 'Medium Risk'
         WHEN old_score >= 70 THEN 'Low Risk' END AS old_category
FROM prediction_history
