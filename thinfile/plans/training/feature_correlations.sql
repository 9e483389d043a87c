-- uses: scored(applicants)
WITH variables AS (
    SELECT unnest(range(13)) AS place, unnest([
        'monthly_upi_transactions', 'avg_transaction_amount', 'bill_payment_timeliness',
        'mobile_recharge_frequency', 'age', 'income', 'savings_ratio', 'spending_ratio',
        'payment_delay_days', 'digital_activity_score', 'financial_discipline_score',
        'is_underbanked', 'loan_repaid'
    ]) AS name
)
SELECT
    a.name AS feature_a,
    b.name AS feature_b,
    count(applicant_id) AS applicants,
    nullif(corr(coalesce(term_values[a.name], loan_repaid),
                coalesce(term_values[b.name], loan_repaid)), 'NaN') AS correlation
FROM variables AS a
JOIN variables AS b ON a.place < b.place
LEFT JOIN scored_applicants ON is_valid AND loan_repaid IN (0, 1)
GROUP BY feature_a, feature_b
