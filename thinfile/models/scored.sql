-- uses: checked({rows}), featured(checked_{rows})
-- Rows with their terms' values and, if they are valid, their results under the saved scorecard.
SELECT
    *,
    round_even(probability * 10000, 0) / 10000 AS probability_of_repayment,
    round_even(probability * 100 * 100, 0) / 100 AS risk_score,
    CASE WHEN risk_score < 40 THEN 'High Risk'
         WHEN risk_score < 70 THEN 'Medium Risk'
         WHEN risk_score >= 70 THEN 'Low Risk' END AS risk_category
FROM (
    SELECT * EXCLUDE (terms), if(is_valid, 1 / (1 + exp(-list_sum([
        t.weight * (coalesce(term_values[t.term], 0) - t.center) / t.spread FOR t IN terms
    ]))), NULL) AS probability
    FROM (
        SELECT *, (SELECT list(model_terms) FROM model_terms) AS terms, MAP {
            'intercept': 1e0,
            'monthly_upi_transactions': monthly_upi_transactions,
            'avg_transaction_amount': avg_transaction_amount,
            'bill_payment_timeliness': bill_payment_timeliness,
            'mobile_recharge_frequency': mobile_recharge_frequency,
            'age': age,
            'income': income,
            'savings_ratio': savings_ratio,
            'spending_ratio': spending_ratio,
            'payment_delay_days': payment_delay_days,
            'digital_activity_score': digital_activity_score,
            'financial_discipline_score': financial_discipline_score,
            'is_underbanked': is_underbanked,
            concat('location_type=', location_type): 1,
            concat('occupation=', occupation): 1
        } AS term_values
        FROM featured_checked_{rows}
    )
)
