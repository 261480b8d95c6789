-- uses: gold_riders, gold_payments, payments_enriched
SELECT month, month_name, revenue,
       CASE WHEN revenue < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(revenue)) AS revenue_label
FROM (SELECT month, month_name, round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) * 100, 0) / 100 AS revenue FROM payments_enriched GROUP BY 1, 2)
