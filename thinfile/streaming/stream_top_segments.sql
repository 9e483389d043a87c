-- uses: requests, typed(requests), checked(typed_requests), featured(checked_typed_requests)
WITH best_requests AS (
    SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS request_day
    FROM featured_checked_typed_requests
    WHERE is_valid AND applicant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request_day, location_type, applicant_id
        ORDER BY repayment_signal DESC, request_id
    ) = 1
)
SELECT
    request_day, location_type,
    CAST(row_number() OVER (
        PARTITION BY request_day, location_type ORDER BY repayment_signal DESC, request_id
    ) AS INTEGER) AS segment_rank,
    applicant_id, request_id, repayment_signal
FROM best_requests
QUALIFY segment_rank <= 5
