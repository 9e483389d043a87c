-- uses: filled({rows}), featured(filled_{rows})
-- Cleaned rows with the benchmarks of their location and occupation.
SELECT
    * EXCLUDE (filled_inputs, heuristic_score),
    count(*) OVER same_location AS location_population,
    avg(income) OVER same_location AS location_avg_income,
    avg(repayment_signal) OVER same_location AS location_avg_signal,
    count(*) OVER same_occupation AS occupation_population,
    avg(savings_ratio) OVER same_occupation AS occupation_avg_savings,
    avg(payment_delay_days) OVER same_occupation AS occupation_avg_delay,
    income / nullif(location_avg_income, 0) AS relative_income,
    savings_ratio / nullif(occupation_avg_savings, 0) AS relative_savings
FROM featured_filled_{rows}
WINDOW same_location AS (PARTITION BY location_type), same_occupation AS (PARTITION BY occupation)
