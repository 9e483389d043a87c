-- uses: requests, typed(requests), checked(typed_requests)
SELECT
    to_timestamp((floor(epoch_us(received_at) / 216e8) - steps_back) * 21600) AS window_start,
    coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
    count(*) AS requests,
    count(*) FILTER (NOT is_valid) AS rejected,
    count(*) FILTER (NOT is_readable) AS unreadable,
    rejected / count(*) AS rejection_rate
FROM (SELECT *, unnest(range(4)) AS steps_back FROM checked_typed_requests)
GROUP BY 1, 2
