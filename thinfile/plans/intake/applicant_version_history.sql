WITH events AS (
    SELECT *, false AS is_deleted FROM applicants
    UNION ALL BY NAME
    SELECT * FROM applicant_updates
    QUALIFY row_number() OVER (PARTITION BY applicant_id, updated_at ORDER BY update_id DESC) = 1
)
SELECT
    applicant_id,
    count(*) FILTER (NOT is_deleted) OVER timeline AS version_no,
    update_id,
    updated_at AS valid_from,
    lead(updated_at) OVER timeline AS valid_to,
    * EXCLUDE (applicant_id, update_id, updated_at, is_deleted)
FROM events
WINDOW timeline AS (PARTITION BY applicant_id ORDER BY updated_at NULLS FIRST)
QUALIFY NOT is_deleted
