-- uses: gold_payments, rider_month_payments
SELECT * FROM rider_month_payments
