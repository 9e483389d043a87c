-- uses: loans
SELECT
    log_month, model_version,
    count(*) FILTER (p > 0.5 AND outcome = 1) AS tp,
    count(*) FILTER (p > 0.5 AND outcome = 0) AS fp,
    count(*) FILTER (p <= 0.5 AND outcome = 1) AS fn,
    count(*) FILTER (p <= 0.5 AND outcome = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    avg((p - outcome) ^ 2) AS brier
FROM loans
GROUP BY log_month, model_version
