-- uses: filled(applicants), requests, typed(requests), checked(typed_requests)
SELECT
    request_id,
    request.income / (SELECT nullif(avg(income), 0) FROM filled_applicants AS peer
                      WHERE peer.location_type = request.location_type) AS relative_income,
    request.savings_ratio / (SELECT nullif(avg(savings_ratio), 0) FROM filled_applicants AS peer
                             WHERE peer.occupation = request.occupation) AS relative_savings,
    own.applicant_id IS NOT NULL AS on_file,
    if(isfinite(own.income), own.income, NULL) AS recorded_income
FROM checked_typed_requests AS request
LEFT JOIN applicants AS own ON own.applicant_id = request.applicant_id
WHERE is_valid
