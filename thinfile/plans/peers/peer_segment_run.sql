-- uses: dropped_applicants, nearly_filled(dropped_applicants)
-- uses: enriched(nearly_filled_dropped_applicants)
SELECT * FROM enriched_nearly_filled_dropped_applicants
