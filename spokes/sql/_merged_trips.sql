SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id,
       CAST(NULL AS TIMESTAMP) AS delivered_at
FROM (SELECT DISTINCT * FROM trips_raw) t
WHERE NOT EXISTS (SELECT 1 FROM trips_late l WHERE l.trip_id = t.trip_id)
UNION ALL
SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id,
       CAST(delivered_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivered_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY delivered_at DESC) AS rn
    FROM trips_late
) l
WHERE rn = 1
