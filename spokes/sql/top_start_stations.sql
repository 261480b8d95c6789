-- uses: gold_riders, trip_times, gold_trips, trips_enriched
SELECT start_station_id, total_minutes, round_even(total_minutes / 60 * 100, 0) / 100 AS total_hours
FROM (
    SELECT start_station_id, CAST(coalesce(sum(trip_duration_min), 0) AS DOUBLE) AS total_minutes
    FROM trips_enriched WHERE start_station_id IS NOT NULL GROUP BY 1
)
ORDER BY total_minutes DESC, start_station_id ASC
LIMIT 10
