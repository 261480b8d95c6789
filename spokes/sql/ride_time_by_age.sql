-- uses: gold_riders, trip_times, gold_trips, trips_enriched
SELECT rider_age, CAST(coalesce(sum(trip_duration_min), 0) AS DOUBLE) AS total_minutes,
       round_even(coalesce(sum(trip_duration_min), 0) / 60 * 100, 0) / 100 AS total_hours
FROM trips_enriched WHERE rider_age IS NOT NULL GROUP BY 1
