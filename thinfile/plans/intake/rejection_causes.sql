-- uses: requests, typed(requests), checked(typed_requests)
WITH verdicts AS (
    SELECT coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
           if(is_readable, violations, ['payload']) AS violations
    FROM checked_typed_requests
)
SELECT channel, cause, count(*) AS requests, count(*) / any_value(channel_total) AS share
FROM (SELECT channel, unnest(violations) AS cause FROM verdicts)
JOIN (SELECT channel, count(*) AS channel_total FROM verdicts GROUP BY channel) USING (channel)
GROUP BY channel, cause
