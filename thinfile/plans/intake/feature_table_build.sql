-- uses: dropped_applicants, nearly_filled(dropped_applicants)
-- uses: filled(nearly_filled_dropped_applicants), featured(filled_nearly_filled_dropped_applicants)
SELECT * EXCLUDE (filled_inputs, repayment_signal, heuristic_score)
FROM featured_filled_nearly_filled_dropped_applicants
