SELECT
    payment_id,
    CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(payment_date AS DATE) END AS payment_date,
    CASE WHEN regexp_full_match(payment_amount, '-?[0-9]+([.][0-9]{1,2})?') THEN try_cast(payment_amount AS DECIMAL(12, 2)) END AS payment_amount,
    rider_id
FROM payments_raw
