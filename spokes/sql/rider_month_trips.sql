-- uses: gold_riders, trip_times, gold_trips, rider_month_trips
SELECT * FROM rider_month_trips
