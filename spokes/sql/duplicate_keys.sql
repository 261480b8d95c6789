WITH keyed AS (
    SELECT 'riders_raw' AS table_name, rider_id AS key_value, md5(concat_ws('|', coalesce(rider_id, '<n>'), coalesce(first_name, '<n>'), coalesce(last_name, '<n>'), coalesce(rider_address, '<n>'), coalesce(birthday_date, '<n>'), coalesce(account_start_date, '<n>'), coalesce(account_end_date, '<n>'), coalesce(is_member, '<n>'))) AS version FROM riders_raw
    UNION ALL
    SELECT 'payments_raw', payment_id, md5(concat_ws('|', coalesce(payment_id, '<n>'), coalesce(payment_date, '<n>'), coalesce(payment_amount, '<n>'), coalesce(rider_id, '<n>'))) FROM payments_raw
    UNION ALL
    SELECT 'stations_raw', station_id, md5(concat_ws('|', coalesce(station_id, '<n>'), coalesce(station_name, '<n>'), coalesce(station_lat, '<n>'), coalesce(station_long, '<n>'))) FROM stations_raw
    UNION ALL
    SELECT 'trips_raw', trip_id, md5(concat_ws('|', coalesce(trip_id, '<n>'), coalesce(rideable_type, '<n>'), coalesce(started_at, '<n>'), coalesce(ended_at, '<n>'), coalesce(start_station_id, '<n>'), coalesce(end_station_id, '<n>'), coalesce(rider_id, '<n>'))) FROM trips_raw
)
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT version) AS BIGINT) AS version_count
FROM keyed WHERE key_value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
