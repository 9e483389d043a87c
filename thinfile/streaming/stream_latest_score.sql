-- uses: requests, typed(requests), scored(typed_requests)
SELECT
    applicant_id, request_id, event_time, risk_score, risk_category,
    lag(risk_score) OVER timeline AS previous_score,
    coalesce(risk_score < previous_score AND risk_category <> lag(risk_category) OVER timeline,
             false) AS downgraded,
    row_number() OVER timeline AS requests
FROM scored_typed_requests
WHERE is_valid AND applicant_id IS NOT NULL
WINDOW timeline AS (PARTITION BY applicant_id ORDER BY event_time, request_id)
QUALIFY lead(request_id) OVER timeline IS NULL
