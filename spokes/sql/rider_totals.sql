-- uses: gold_riders, trip_times, gold_trips, gold_payments
SELECT rider_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue, CAST(sum(is_trip) AS BIGINT) AS trip_count,
       CAST(coalesce(sum(minutes), 0) AS DOUBLE) AS total_minutes
FROM (
    SELECT rider_id, payment_amount AS amount, 0 AS is_trip, NULL::DOUBLE AS minutes FROM gold_payments WHERE rider_id IS NOT NULL
    UNION ALL
    SELECT rider_id, NULL, 1, trip_duration_min FROM gold_trips
)
GROUP BY 1
