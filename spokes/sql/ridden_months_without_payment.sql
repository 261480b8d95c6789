-- uses: gold_riders, trip_times, gold_trips, gold_payments, rider_month_payments, rider_month_trips
SELECT t.* FROM rider_month_trips t
WHERE NOT EXISTS (SELECT 1 FROM rider_month_payments p WHERE t.rider_id = p.rider_id AND t.year = p.year AND t.month = p.month)
