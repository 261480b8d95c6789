-- uses: merged_trips, upserted_riders
SELECT
    t.trip_id,
    t.rideable_type,
    t.start AS started_at,
    t.finish AS ended_at,
    t.start_station_id,
    t.end_station_id,
    t.rider_id,
    CAST(round((floor(epoch(t.finish)) - floor(epoch(t.start))) / 60.0) + 0e0 AS DOUBLE) AS trip_duration_min,
    CAST(floor(date_diff('day',
        CASE WHEN regexp_full_match(r.birthday_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(r.birthday_date AS DATE) END,
        DATE '2022-07-01') / 365.0) AS INTEGER) AS rider_age
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
             THEN try_cast(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS start,
        CASE WHEN regexp_full_match(ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
             THEN try_cast(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS finish
    FROM merged_trips
) t
JOIN upserted_riders r ON r.rider_id = t.rider_id
