SELECT
    rider_id,
    CAST(year(started_at) AS INTEGER) AS year,
    CAST(month(started_at) AS INTEGER) AS month,
    CAST(count(trip_id) AS BIGINT) AS trip_count,
    CAST(coalesce(sum(trip_duration_min), 0) AS DOUBLE) AS total_minutes
FROM gold_trips
WHERE started_at IS NOT NULL
GROUP BY 1, 2, 3
