-- uses: logged_predictions
SELECT
    log_day,
    count(*) AS predictions,
    count(DISTINCT applicant_id) AS applicants,
    count(*) FILTER (old_category = 'High Risk') AS high_risk,
    count(*) FILTER (old_category = 'Medium Risk') AS medium_risk,
    count(*) FILTER (old_category = 'Low Risk') AS low_risk,
    count(*) - count(old_score) AS unscored,
    avg(old_score) AS avg_score,
    (SELECT avg(old_score) FROM logged_predictions AS week
     WHERE week.log_day BETWEEN today.log_day - 6 AND today.log_day) AS avg_score_7d
FROM logged_predictions AS today
GROUP BY log_day
