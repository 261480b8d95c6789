-- uses: gold_riders, gold_payments, payments_enriched
SELECT year, iso_week, round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) * 100, 0) / 100 AS revenue FROM payments_enriched GROUP BY 1, 2
