-- uses: gold_riders, trip_times, gold_trips
SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(coalesce(sum(trip_duration_min), 0) AS DOUBLE) AS total_minutes
FROM gold_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2
