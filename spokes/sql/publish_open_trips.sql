-- uses: gold_riders, gold_stations
SELECT
    t.trip_id, t.rideable_type, t.started_at, t.ended_at,
    t.start_station_id, a.station_name AS start_station_name, a.station_lat AS start_lat, a.station_long AS start_long,
    t.end_station_id, b.station_name AS end_station_name, b.station_lat AS end_lat, b.station_long AS end_long,
    CASE WHEN EXISTS (SELECT 1 FROM gold_riders r WHERE r.rider_id = t.rider_id AND r.is_member) THEN 'Member' ELSE 'Casual' END AS relation_type
FROM (
    SELECT trip_times.* FROM (SELECT DISTINCT * FROM trips_raw) AS trips_raw
    , LATERAL (
        SELECT trips_raw.trip_id, trips_raw.rideable_type,
            CASE WHEN regexp_full_match(trips_raw.started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
                 THEN try_cast(replace(trips_raw.started_at, 'T', ' ') AS TIMESTAMP) END AS started_at,
            CASE WHEN regexp_full_match(trips_raw.ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
                 THEN try_cast(replace(trips_raw.ended_at, 'T', ' ') AS TIMESTAMP) END AS ended_at,
            trips_raw.start_station_id, trips_raw.end_station_id, trips_raw.rider_id
    ) AS trip_times
) t
LEFT JOIN (SELECT DISTINCT ON (station_id) * FROM gold_stations ORDER BY station_id, station_name NULLS LAST, station_lat NULLS LAST, station_long NULLS LAST) a ON a.station_id = t.start_station_id
LEFT JOIN (SELECT DISTINCT ON (station_id) * FROM gold_stations ORDER BY station_id, station_name NULLS LAST, station_lat NULLS LAST, station_long NULLS LAST) b ON b.station_id = t.end_station_id
WHERE t.started_at IS NOT NULL AND t.rider_id IN (SELECT rider_id FROM riders_raw)
