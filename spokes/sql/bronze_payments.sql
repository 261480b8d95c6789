SELECT payment_id, payment_date, payment_amount, rider_id FROM payments_raw
