WITH used AS (
    SELECT start_station_id AS station_id, 1 AS s, 0 AS e FROM trips_raw WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, 0, 1 FROM trips_raw WHERE end_station_id IS NOT NULL
)
SELECT station_id, CAST(sum(s) AS BIGINT) AS start_count, CAST(sum(e) AS BIGINT) AS end_count
FROM used
WHERE station_id NOT IN (SELECT station_id FROM stations_raw WHERE station_id IS NOT NULL)
GROUP BY 1
