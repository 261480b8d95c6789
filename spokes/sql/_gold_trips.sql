SELECT
    t.trip_id,
    t.rideable_type,
    t.started_at,
    t.ended_at,
    t.start_station_id,
    t.end_station_id,
    t.rider_id,
    CAST(round((floor(epoch(t.ended_at)) - floor(epoch(t.started_at))) / 60.0) + 0e0 AS DOUBLE) AS trip_duration_min,
    CAST(floor(date_diff('day', r.birthday_date, DATE '2022-07-01') / 365.0) AS INTEGER) AS rider_age
FROM trip_times t
JOIN gold_riders r ON t.rider_id = r.rider_id
