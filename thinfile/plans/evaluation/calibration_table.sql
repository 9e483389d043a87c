-- uses: loans
SELECT
    model_version,
    CAST(least(floor(10 * p), 9) AS INTEGER) AS bin,
    count(*) AS loans,
    avg(p) AS avg_probability,
    avg(outcome) AS repaid_rate,
    sum(abs(sum(p - outcome))) OVER version / sum(count(*)) OVER version AS calibration_error
FROM loans
GROUP BY model_version, bin
WINDOW version AS (PARTITION BY model_version)
