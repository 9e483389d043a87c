-- uses: inputs_of(applicants)
WITH binned AS (
    SELECT input_name, loan_repaid, CASE
        WHEN number IS NULL THEN coalesce(text, 'unknown')
        ELSE CAST(10 * (rank() OVER (same_input ORDER BY number NULLS LAST) - 1)
                  // count(number) OVER same_input AS VARCHAR)
    END AS bin
    FROM inputs_of_applicants
    WHERE loan_repaid IN (0, 1)
    WINDOW same_input AS (PARTITION BY input_name)
),
shares AS (
    SELECT
        input_name, bin,
        count(*) FILTER (loan_repaid = 1) AS repaid,
        count(*) FILTER (loan_repaid = 0) AS defaulted,
        (repaid + 5e-1) / sum(repaid + 5e-1) OVER (PARTITION BY input_name) AS good,
        (defaulted + 5e-1) / sum(defaulted + 5e-1) OVER (PARTITION BY input_name) AS bad
    FROM binned
    GROUP BY input_name, bin
)
SELECT input_name, bin, repaid, defaulted, ln(good / bad) AS weight_of_evidence,
       sum((good - bad) * ln(good / bad)) OVER (PARTITION BY input_name) AS information_value
FROM shares
