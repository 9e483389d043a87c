-- Distinct requests with the text of each input that their payload gives.
WITH payloads AS (
    SELECT DISTINCT * EXCLUDE (payload),
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
           END AS body
    FROM score_requests
)
SELECT
    * EXCLUDE (body),
    coalesce(sent_at, received_at) AS event_time,
    body IS NOT NULL AS is_readable,
    [
        if(name <> 'occupation' OR json_type(body, '$.occupation') = 'VARCHAR',
           json_extract_string(body, '$.' || name), NULL)
        FOR name IN [
            'monthly_upi_transactions', 'avg_transaction_amount', 'bill_payment_timeliness',
            'mobile_recharge_frequency', 'age', 'location_type', 'income', 'occupation',
            'savings_ratio', 'spending_ratio', 'payment_delay_days'
        ]
    ] AS texts
FROM payloads
