-- uses: gold_riders, trip_times, gold_trips, gold_stations, positions
SELECT d.*, CASE WHEN trip_duration_min > 0 THEN distance_km / trip_duration_min * 60 END AS speed_kmh
FROM (
    SELECT t.trip_id, t.rideable_type, t.start_station_id, t.end_station_id, t.trip_duration_min,
           2 * 6371e0 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.long - b.long) / 2), 2))) AS distance_km
    FROM gold_trips t
    LEFT JOIN positions a ON a.station_id = t.start_station_id
    LEFT JOIN positions b ON b.station_id = t.end_station_id
) d
