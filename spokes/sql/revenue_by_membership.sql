-- uses: gold_riders, gold_payments, payments_enriched
SELECT CASE WHEN is_member THEN 'Member' ELSE 'Casual' END AS relation_type,
       round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) * 100, 0) / 100 AS revenue, CAST(count(payment_id) AS BIGINT) AS payment_count
FROM payments_enriched GROUP BY 1
