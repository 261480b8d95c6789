-- uses: gold_riders, gold_payments
SELECT payment_id, rider_id, payment_date, reason FROM (
    SELECT p.*, CASE
        WHEN p.rider_id IS NULL THEN 'missing_rider'
        WHEN NOT EXISTS (SELECT 1 FROM gold_riders r WHERE r.rider_id = p.rider_id) THEN 'unknown_rider'
        WHEN p.payment_date IS NULL THEN 'no_date'
        WHEN p.payment_date NOT BETWEEN DATE '2013-02-01' AND DATE '2022-02-01' THEN 'outside_calendar'
    END AS reason
    FROM gold_payments p
) WHERE reason IS NOT NULL
