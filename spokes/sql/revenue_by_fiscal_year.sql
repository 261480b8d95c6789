-- uses: gold_riders, gold_payments, payments_enriched
SELECT 'OCT' AS fiscal_calendar, fiscal_year_oct AS fiscal_year, round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) * 100, 0) / 100 AS revenue FROM payments_enriched GROUP BY 2
UNION ALL
SELECT 'JUL' AS fiscal_calendar, fiscal_year_jul AS fiscal_year, round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) * 100, 0) / 100 AS revenue FROM payments_enriched GROUP BY 2
