-- uses: income_vs_risk
SELECT CAST(round_even(heuristic_score, 0) AS INTEGER) AS score_bucket, count(*) AS applicants
FROM income_vs_risk
WHERE heuristic_score IS NOT NULL
GROUP BY score_bucket
