-- uses: headed_records, typed(headed_records), nearly_filled(typed_headed_records)
-- uses: enriched(nearly_filled_typed_headed_records)
SELECT
    applicant_id.upload_id, applicant_id.line_no,
    monthly_upi_transactions, avg_transaction_amount, bill_payment_timeliness,
    mobile_recharge_frequency, age, location_type, income, occupation,
    savings_ratio, spending_ratio, payment_delay_days, loan_repaid, extra_cells,
    digital_activity_score, financial_discipline_score, repayment_signal, is_underbanked,
    location_population, location_avg_income, location_avg_signal,
    occupation_population, occupation_avg_savings, occupation_avg_delay,
    relative_income, relative_savings
FROM enriched_nearly_filled_typed_headed_records JOIN headed_records USING (applicant_id)
