-- The typed record columns of rows whose list `texts` holds them in file order.
SELECT
    * EXCLUDE (written),
    ints[1] AS monthly_upi_transactions,
    doubles[2] AS avg_transaction_amount,
    doubles[3] AS bill_payment_timeliness,
    ints[4] AS mobile_recharge_frequency,
    ints[5] AS age,
    texts[6] AS location_type,
    doubles[7] AS income,
    texts[8] AS occupation,
    doubles[9] AS savings_ratio,
    doubles[10] AS spending_ratio,
    ints[11] AS payment_delay_days,
    ints[12] AS loan_repaid
FROM (
    SELECT *, [if(x = floor(x), TRY_CAST(x AS INTEGER), NULL) FOR x IN written] AS ints,
           [if(isfinite(x), x, NULL) FOR x IN written] AS doubles
    FROM (
        SELECT *, [
            if(regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
               TRY_CAST(trim(t) AS DOUBLE), NULL)
            FOR t IN texts
        ] AS written
        FROM {rows}
    )
)
