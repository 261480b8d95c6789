-- uses: gold_payments
SELECT * FROM gold_payments
