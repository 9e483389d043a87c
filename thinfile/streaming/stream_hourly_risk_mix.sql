-- uses: requests, typed(requests), scored(typed_requests)
SELECT
    to_timestamp(floor(epoch_us(event_time) / 36e8) * 3600) AS hour_start,
    location_type,
    count(*) FILTER (risk_category = 'High Risk') AS high_risk,
    count(*) FILTER (risk_category = 'Medium Risk') AS medium_risk,
    count(*) FILTER (risk_category = 'Low Risk') AS low_risk,
    avg(risk_score) AS avg_score,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 36e8) AS late_requests
FROM scored_typed_requests
WHERE is_valid
GROUP BY hour_start, location_type
