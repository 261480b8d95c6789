-- uses: gold_payments
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, rider_id ASC) AS INTEGER) AS rank, rider_id, revenue
FROM (
    SELECT rider_id, CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) AS revenue
    FROM gold_payments WHERE rider_id IS NOT NULL GROUP BY 1
)
ORDER BY revenue DESC, rider_id ASC
LIMIT 100
