-- uses: gold_riders, trip_times, gold_trips, trips_enriched
SELECT relation_type, total_minutes, total_hours,
       round_even(100 * total_hours / nullif(sum(total_hours) OVER (), 0) * 100, 0) / 100 AS share_pct
FROM (
    SELECT CASE WHEN r.is_member THEN 'Member' ELSE 'Casual' END AS relation_type,
           CAST(coalesce(sum(e.trip_duration_min), 0) AS DOUBLE) AS total_minutes,
           round_even(coalesce(sum(e.trip_duration_min), 0) / 60, 0) AS total_hours
    FROM trips_enriched e JOIN gold_riders r ON e.rider_id = r.rider_id
    GROUP BY 1
)
