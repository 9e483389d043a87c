-- uses: filled(applicants), featured(filled_applicants)
SELECT applicant_id, monthly_upi_transactions, income, digital_activity_score, is_underbanked,
       count(*) OVER () AS total_rows
FROM featured_filled_applicants
ORDER BY applicant_id
LIMIT 10
