-- uses: filled(applicants), featured(filled_applicants)
SELECT
    applicant_id, location_type, repayment_signal,
    row_number() OVER (PARTITION BY location_type ORDER BY repayment_signal DESC, applicant_id)
        AS segment_rank,
    count(*) OVER (PARTITION BY location_type) AS location_population
FROM featured_filled_applicants
