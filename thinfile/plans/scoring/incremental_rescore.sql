-- uses: scored(applicants), deciding_updates, scored(deciding_updates)
SELECT
    applicant_id,
    on_file.risk_score AS old_score,
    if(latest.is_deleted, NULL, latest.risk_score) AS new_score,
    CASE WHEN old_score IS NULL AND new_score IS NOT NULL THEN 'added'
         WHEN old_score IS NOT NULL AND new_score IS NULL THEN 'removed'
         WHEN old_score <> new_score THEN 'changed'
         ELSE 'unchanged' END AS change_kind
FROM scored_deciding_updates AS latest LEFT JOIN scored_applicants AS on_file USING (applicant_id)
