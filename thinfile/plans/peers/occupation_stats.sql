-- uses: filled(applicants)
SELECT occupation, count(*) AS occupation_population, avg(savings_ratio) AS occupation_avg_savings,
       avg(payment_delay_days) AS occupation_avg_delay
FROM filled_applicants
GROUP BY occupation
