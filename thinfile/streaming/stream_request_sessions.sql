-- uses: requests, typed(requests), scored(typed_requests)
WITH tries AS (
    SELECT applicant_id, request_id, sent_at, risk_score,
           epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER timeline > 18e8 AS starts_session
    FROM scored_typed_requests
    WHERE applicant_id IS NOT NULL AND sent_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY applicant_id ORDER BY sent_at, request_id)
)
SELECT
    applicant_id,
    min(sent_at) AS session_start,
    max(sent_at) AS session_end,
    count(*) AS requests,
    count(risk_score) AS valid_requests,
    first(risk_score ORDER BY sent_at, request_id) FILTER (risk_score IS NOT NULL) AS first_score,
    max(risk_score) AS best_score
FROM (
    SELECT *, count(*) FILTER (starts_session)
              OVER (PARTITION BY applicant_id ORDER BY sent_at, request_id) AS session_no
    FROM tries
)
GROUP BY applicant_id, session_no
HAVING count(*) > 1
