-- uses: enriched(applicants)
SELECT location_type, count(*) AS location_population, avg(income) AS location_avg_income,
       avg(repayment_signal) AS avg_repayment_signal, avg(relative_income) AS avg_relative_income
FROM enriched_applicants
GROUP BY location_type
