-- uses: gold_riders, trip_times, gold_trips
SELECT * FROM gold_trips
ORDER BY started_at ASC NULLS LAST, trip_id ASC NULLS LAST, ended_at ASC NULLS LAST, rideable_type ASC NULLS LAST,
         start_station_id ASC NULLS LAST, end_station_id ASC NULLS LAST, rider_id ASC NULLS LAST,
         trip_duration_min ASC NULLS LAST, rider_age ASC NULLS LAST
LIMIT 20
