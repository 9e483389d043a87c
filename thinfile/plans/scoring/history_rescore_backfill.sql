-- uses: logged_predictions, scored(logged_predictions)
SELECT prediction_id, log_month, old_score, risk_score AS new_score, old_category,
       risk_category AS new_category, old_category <> risk_category AS band_changed
FROM scored_logged_predictions
WHERE is_valid
