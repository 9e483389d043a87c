-- uses: checked(applicants), inputs_of(checked_applicants)
-- uses: logged_predictions, inputs_of(logged_predictions)
WITH baseline AS (
    SELECT input_name, number FROM inputs_of_checked_applicants WHERE is_valid
),
deciles AS (
    SELECT input_name, list_distinct([
        sorted[CAST(ceil(j * len(sorted) / 10) AS BIGINT)] FOR j IN generate_series(1, 9)
    ]) AS edges
    FROM (SELECT input_name, list(number ORDER BY number) AS sorted FROM baseline GROUP BY 1)
),
expected AS (
    SELECT input_name, len([edge FOR edge IN edges IF edge < number]) AS bin, count(*) AS hits
    FROM baseline JOIN deciles USING (input_name)
    GROUP BY ALL
),
seen AS (
    SELECT log_month, input_name, coalesce(len(edges), 0) + 1 AS bins,
           coalesce(len([edge FOR edge IN edges IF edge < number]), 0) AS bin, count(*) AS hits
    FROM inputs_of_logged_predictions LEFT JOIN deciles USING (input_name)
    WHERE number IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT
        log_month, input_name, seen.hits,
        (coalesce(seen.hits, 0) + 5e-1) / sum(coalesce(seen.hits, 0) + 5e-1) OVER all_bins AS m,
        (coalesce(expected.hits, 0) + 5e-1) / sum(coalesce(expected.hits, 0) + 5e-1) OVER all_bins
            AS b
    FROM (SELECT DISTINCT log_month, input_name, unnest(range(bins)) AS bin FROM seen)
    LEFT JOIN seen USING (log_month, input_name, bin)
    LEFT JOIN expected USING (input_name, bin)
    WINDOW all_bins AS (PARTITION BY log_month, input_name)
)
SELECT log_month, input_name, CAST(sum(hits) AS BIGINT) AS finite_values,
       sum((m - b) * ln(m / b)) AS stability_index
FROM shares
GROUP BY log_month, input_name
