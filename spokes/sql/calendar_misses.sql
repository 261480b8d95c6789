-- uses: gold_riders, trip_times, gold_trips, gold_payments
SELECT fact, position, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT 'trips' AS fact, CAST(started_at AS DATE) AS d FROM gold_trips
    UNION ALL SELECT 'payments', payment_date FROM gold_payments
) x
CROSS JOIN LATERAL (SELECT CASE WHEN d IS NULL THEN 'no_date' WHEN d < DATE '2013-02-01' THEN 'before'
                                WHEN d > DATE '2022-02-01' THEN 'after' ELSE 'inside' END AS position)
GROUP BY 1, 2
