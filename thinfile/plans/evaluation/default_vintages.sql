-- uses: loans
WITH lagged AS (
    SELECT *, greatest(date_diff('month', log_month,
        CAST(date_trunc('month', make_timestamp(epoch_us(reported_at))) AS DATE)), 0) AS lag
    FROM loans
),
months AS (
    SELECT log_month, risk_category, unnest(generate_series(0, max(lag))) AS months_after
    FROM lagged
    GROUP BY log_month, risk_category
)
SELECT
    log_month, risk_category,
    CAST(months_after AS INTEGER) AS months_after,
    count(*) AS loans,
    count(*) FILTER (outcome = 0 AND lag <= months_after) AS defaults_to_date,
    defaults_to_date / count(*) AS default_rate
FROM months JOIN lagged USING (log_month, risk_category)
GROUP BY 1, 2, 3
