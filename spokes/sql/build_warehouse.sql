-- uses: gold_riders, trip_times, gold_trips, gold_payments, gold_stations
SELECT 'dim_riders' AS table_name, count(*) AS row_count FROM gold_riders
UNION ALL SELECT 'fact_payments', count(*) FROM gold_payments
UNION ALL SELECT 'dim_stations', count(*) FROM gold_stations
UNION ALL SELECT 'fact_trips', count(*) FROM gold_trips
UNION ALL SELECT 'dim_dates', CAST(date_diff('day', DATE '2013-02-01', DATE '2022-02-01') + 1 AS BIGINT)
