-- Each applicant's latest update.
SELECT *
FROM applicant_updates
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY updated_at DESC, update_id DESC) = 1
