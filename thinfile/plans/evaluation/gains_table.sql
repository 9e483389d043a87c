-- uses: loans
SELECT
    CAST(tenth + 1 AS INTEGER) AS decile,
    count(*) AS loans,
    count(*) FILTER (outcome = 0) AS defaults,
    min(p) AS min_probability,
    max(p) AS max_probability,
    sum(defaults) OVER (ORDER BY tenth) / nullif(sum(defaults) OVER (), 0) AS captured_share,
    avg(1 - outcome) / nullif(sum(defaults) OVER () / sum(count(*)) OVER (), 0) AS lift
FROM (
    SELECT *, 10 * (row_number() OVER (ORDER BY p, prediction_id) - 1) // count(*) OVER () AS tenth
    FROM loans
)
GROUP BY tenth
