-- uses: gold_riders, trip_times, gold_trips, trips_enriched
SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id,
       trip_duration_min, rider_age, start_date, day_of_week, day_name, start_hour
FROM trips_enriched
