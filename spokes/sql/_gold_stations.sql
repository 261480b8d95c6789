SELECT
    station_id,
    station_name,
    CASE WHEN regexp_full_match(station_lat, '-?[0-9]+([.][0-9]+)?') THEN try_cast(station_lat AS DOUBLE) END AS station_lat,
    CASE WHEN regexp_full_match(station_long, '-?[0-9]+([.][0-9]+)?') THEN try_cast(station_long AS DOUBLE) END AS station_long
FROM stations_raw
