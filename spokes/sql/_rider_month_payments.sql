SELECT
    rider_id,
    CAST(year(payment_date) AS INTEGER) AS year,
    CAST(month(payment_date) AS INTEGER) AS month,
    CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) AS revenue
FROM gold_payments
WHERE rider_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY 1, 2, 3
