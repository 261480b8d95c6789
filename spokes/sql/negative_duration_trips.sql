-- uses: gold_riders, trip_times, gold_trips
SELECT trip_id, rider_id, started_at, ended_at, trip_duration_min FROM gold_trips WHERE trip_duration_min < 0
