-- uses: gold_riders, gold_payments, payments_enriched
SELECT payment_id, payment_date, payment_amount, rider_id, year, quarter, month, month_name,
       age_at_account_start, is_member
FROM payments_enriched
