-- uses: gold_riders, trip_times, gold_trips, trips_enriched
SELECT start_hour,
       CAST(coalesce(sum(trip_duration_min), 0) AS DOUBLE) AS total_minutes,
       CAST(count(trip_id) AS BIGINT) AS trip_count,
       round_even(coalesce(sum(trip_duration_min), 0) / nullif(count(trip_id), 0) * 100, 0) / 100 AS avg_minutes
FROM trips_enriched GROUP BY 1
