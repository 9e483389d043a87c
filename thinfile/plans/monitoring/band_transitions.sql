-- uses: logged_predictions
SELECT
    from_category, to_category,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share,
    avg(gap_micros) / 864e8 AS avg_gap_days
FROM (
    SELECT lag(old_category) OVER timeline AS from_category, old_category AS to_category,
           epoch_us(created_at) - lag(epoch_us(created_at)) OVER timeline AS gap_micros
    FROM logged_predictions
    WHERE applicant_id IS NOT NULL AND old_score IS NOT NULL
    WINDOW timeline AS (PARTITION BY applicant_id ORDER BY created_at, prediction_id)
)
WHERE from_category IS NOT NULL
GROUP BY from_category, to_category
