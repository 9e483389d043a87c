-- uses: loans
SELECT
    model_version,
    CAST(cutoff AS INTEGER) AS cutoff,
    count(*) FILTER (p >= cutoff / 100) AS approved,
    approved / count(*) AS approval_rate,
    avg(1 - outcome) FILTER (p >= cutoff / 100) AS default_rate,
    coalesce(2 * sum(outcome) FILTER (p >= cutoff / 100) / (approved + sum(outcome)), 0) AS f1,
    row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, cutoff) = 1 AS is_best
FROM (SELECT *, unnest(generate_series(0, 100)) AS cutoff FROM loans)
GROUP BY model_version, cutoff
