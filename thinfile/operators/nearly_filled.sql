-- Parsed records with near medians in their numeric gaps: an end of the histogram bin that holds
-- the median if that is within 1% of the ranks, and otherwise the exact lower median.
WITH numbers AS (
    UNPIVOT (
        SELECT COLUMNS([
            'monthly_upi_transactions', 'avg_transaction_amount', 'bill_payment_timeliness',
            'mobile_recharge_frequency', 'age', 'income', 'savings_ratio', 'spending_ratio',
            'payment_delay_days'
        ])::DOUBLE
        FROM {rows}
    ) ON COLUMNS(*) INTO NAME name VALUE x
),
bins AS (
    SELECT
        name, min(x) AS low, max(x) AS high,
        sum(count(*)) OVER (PARTITION BY name) AS n,
        sum(count(*)) OVER (PARTITION BY name ORDER BY min(x)) AS last_rank,
        last_rank - count(*) + 1 AS first_rank
    FROM numbers
    GROUP BY name, floor(sign(x) * (ln(abs(nullif(x, 0))) / ln(2) + 1075) * 128)
),
fills AS (
    SELECT map(list(name), list(CASE
        WHEN ceil(n / 2) - first_rank <= n // 100 THEN low
        WHEN last_rank - ceil(n / 2) <= n // 100 THEN high
        ELSE (SELECT quantile_disc(x, 0.5) FROM numbers WHERE name = bins.name)
    END)) AS f
    FROM bins
    WHERE ceil(n / 2) BETWEEN first_rank AND last_rank
)
SELECT
    applicant_id,
    coalesce(monthly_upi_transactions, f['monthly_upi_transactions']::INTEGER)
        AS monthly_upi_transactions,
    coalesce(avg_transaction_amount, f['avg_transaction_amount']) AS avg_transaction_amount,
    coalesce(bill_payment_timeliness, f['bill_payment_timeliness']) AS bill_payment_timeliness,
    coalesce(mobile_recharge_frequency, f['mobile_recharge_frequency']::INTEGER)
        AS mobile_recharge_frequency,
    coalesce(age, f['age']::INTEGER) AS age,
    location_type,
    coalesce(income, f['income']) AS income,
    occupation,
    coalesce(savings_ratio, f['savings_ratio']) AS savings_ratio,
    coalesce(spending_ratio, f['spending_ratio']) AS spending_ratio,
    coalesce(payment_delay_days, f['payment_delay_days']::INTEGER) AS payment_delay_days,
    loan_repaid
FROM {rows}, fills
