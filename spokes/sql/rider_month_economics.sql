-- uses: gold_riders, trip_times, gold_trips, gold_payments, rider_month_payments, rider_month_trips
SELECT p.rider_id, p.year, p.month, p.revenue, t.trip_count, t.total_minutes,
       round_even(p.revenue / nullif(t.trip_count, 0) * 100, 0) / 100 AS money_per_trip,
       round_even(p.revenue / nullif(t.total_minutes, 0) * 100, 0) / 100 AS money_per_minute
FROM rider_month_payments p
JOIN rider_month_trips t ON p.rider_id = t.rider_id AND p.year = t.year AND p.month = t.month
