SELECT
    trip_id,
    rideable_type,
    CASE WHEN regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN try_cast(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS started_at,
    CASE WHEN regexp_full_match(ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN try_cast(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS ended_at,
    start_station_id,
    end_station_id,
    rider_id
FROM trips_raw
