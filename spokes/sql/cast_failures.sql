WITH failed AS (
    SELECT 'riders_raw' AS table_name, rider_id AS id_value, 'birthday_date' AS column_name, birthday_date AS raw_value
    FROM riders_raw WHERE birthday_date IS NOT NULL AND NOT coalesce(regexp_full_match(birthday_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(birthday_date AS DATE) IS NOT NULL, FALSE)
    UNION ALL
    SELECT 'riders_raw' AS table_name, rider_id AS id_value, 'account_start_date' AS column_name, account_start_date AS raw_value
    FROM riders_raw WHERE account_start_date IS NOT NULL AND NOT coalesce(regexp_full_match(account_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(account_start_date AS DATE) IS NOT NULL, FALSE)
    UNION ALL
    SELECT 'riders_raw' AS table_name, rider_id AS id_value, 'account_end_date' AS column_name, account_end_date AS raw_value
    FROM riders_raw WHERE account_end_date IS NOT NULL AND NOT coalesce(regexp_full_match(account_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(account_end_date AS DATE) IS NOT NULL, FALSE)
    UNION ALL
    SELECT 'riders_raw' AS table_name, rider_id AS id_value, 'is_member' AS column_name, is_member AS raw_value
    FROM riders_raw WHERE is_member IS NOT NULL AND lower(is_member) NOT IN ('true', 'false')
    UNION ALL
    SELECT 'payments_raw' AS table_name, payment_id AS id_value, 'payment_date' AS column_name, payment_date AS raw_value
    FROM payments_raw WHERE payment_date IS NOT NULL AND NOT coalesce(regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(payment_date AS DATE) IS NOT NULL, FALSE)
    UNION ALL
    SELECT 'payments_raw' AS table_name, payment_id AS id_value, 'payment_amount' AS column_name, payment_amount AS raw_value
    FROM payments_raw WHERE payment_amount IS NOT NULL AND NOT coalesce(regexp_full_match(payment_amount, '-?[0-9]+([.][0-9]{1,2})?') AND try_cast(payment_amount AS DECIMAL(12, 2)) IS NOT NULL, FALSE)
    UNION ALL
    SELECT 'stations_raw' AS table_name, station_id AS id_value, 'station_lat' AS column_name, station_lat AS raw_value
    FROM stations_raw WHERE station_lat IS NOT NULL AND NOT coalesce(regexp_full_match(station_lat, '-?[0-9]+([.][0-9]+)?') AND try_cast(station_lat AS DOUBLE) IS NOT NULL, FALSE)
    UNION ALL
    SELECT 'stations_raw' AS table_name, station_id AS id_value, 'station_long' AS column_name, station_long AS raw_value
    FROM stations_raw WHERE station_long IS NOT NULL AND NOT coalesce(regexp_full_match(station_long, '-?[0-9]+([.][0-9]+)?') AND try_cast(station_long AS DOUBLE) IS NOT NULL, FALSE)
    UNION ALL
    SELECT 'trips_raw' AS table_name, trip_id AS id_value, 'started_at' AS column_name, started_at AS raw_value
    FROM trips_raw WHERE started_at IS NOT NULL AND NOT coalesce(regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') AND try_cast(replace(started_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL, FALSE)
    UNION ALL
    SELECT 'trips_raw' AS table_name, trip_id AS id_value, 'ended_at' AS column_name, ended_at AS raw_value
    FROM trips_raw WHERE ended_at IS NOT NULL AND NOT coalesce(regexp_full_match(ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') AND try_cast(replace(ended_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL, FALSE)
)
SELECT table_name, id_value, column_name, raw_value, CAST(count(*) AS BIGINT) AS row_count
FROM failed
GROUP BY 1, 2, 3, 4
