-- uses: gold_riders, gold_payments, payments_enriched
SELECT age_at_account_start, round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE), 0) AS revenue
FROM payments_enriched WHERE age_at_account_start IS NOT NULL GROUP BY 1
