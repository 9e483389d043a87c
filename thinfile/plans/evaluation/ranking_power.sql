-- uses: loans
WITH ranked AS (
    SELECT
        model_version, outcome,
        (rank() OVER up_to_p + count(*) OVER up_to_p) / 2 AS mid_rank,
        sum(outcome) OVER up_to_p / nullif(sum(outcome) OVER version, 0)
            - sum(1 - outcome) OVER up_to_p / nullif(sum(1 - outcome) OVER version, 0) AS gap
    FROM loans
    WINDOW version AS (PARTITION BY model_version),
           up_to_p AS (PARTITION BY model_version ORDER BY p)
)
SELECT
    model_version,
    count(*) FILTER (outcome = 1) AS repaid,
    count(*) FILTER (outcome = 0) AS defaulted,
    (sum(mid_rank * outcome) - repaid * (repaid + 1) / 2) / nullif(repaid * defaulted, 0) AS auc,
    2 * auc - 1 AS gini,
    max(abs(gap)) AS ks
FROM ranked
GROUP BY model_version
