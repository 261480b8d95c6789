-- uses: gold_riders, trip_times, gold_trips, trips_enriched, gold_stations
SELECT s.start_station_id,
       coalesce((SELECT list(DISTINCT g.station_name ORDER BY g.station_name) FROM gold_stations g
                 WHERE g.station_id = s.start_station_id AND g.station_name IS NOT NULL), []::VARCHAR[]) AS station_names,
       s.total_minutes, s.total_hours
FROM (
    SELECT start_station_id, total_minutes, round_even(total_minutes / 60 * 100, 0) / 100 AS total_hours
    FROM (
        SELECT start_station_id, CAST(coalesce(sum(trip_duration_min), 0) AS DOUBLE) AS total_minutes
        FROM trips_enriched WHERE start_station_id IS NOT NULL GROUP BY 1
    )
    ORDER BY total_minutes DESC, start_station_id ASC
    LIMIT 10
) s
