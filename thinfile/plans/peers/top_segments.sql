-- uses: enriched(applicants), segment_rank_all
SELECT enriched_applicants.*, CAST(segment_rank AS INTEGER) AS segment_rank
FROM enriched_applicants JOIN segment_rank_all USING (applicant_id)
WHERE segment_rank <= 5
