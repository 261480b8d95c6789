-- uses: gold_riders, trip_times, gold_trips
SELECT CAST(CASE WHEN trip_duration_min < 0 THEN -5 WHEN trip_duration_min >= 120 THEN 120
                 ELSE 5 * floor(trip_duration_min / 5) END AS INTEGER) AS bin_start,
       CAST(count(*) AS BIGINT) AS trip_count
FROM gold_trips WHERE trip_duration_min IS NOT NULL GROUP BY 1
