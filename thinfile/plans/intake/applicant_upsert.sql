-- uses: deciding_updates
SELECT *
FROM applicants ANTI JOIN deciding_updates USING (applicant_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, is_deleted)
FROM deciding_updates
WHERE NOT is_deleted
