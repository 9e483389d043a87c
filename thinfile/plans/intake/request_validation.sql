-- uses: requests, typed(requests), checked(typed_requests)
SELECT request_id, is_valid AS accepted, if(is_readable, violations, ['payload']) AS violations
FROM checked_typed_requests
