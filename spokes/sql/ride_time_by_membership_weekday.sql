-- uses: gold_riders, trip_times, gold_trips, trips_enriched
SELECT CASE WHEN r.is_member THEN 'Member' ELSE 'Casual' END AS relation_type, e.day_of_week,
       CAST(coalesce(sum(e.trip_duration_min), 0) AS DOUBLE) AS total_minutes,
       CAST(count(e.trip_id) AS BIGINT) AS trip_count,
       round_even(coalesce(sum(e.trip_duration_min), 0) / nullif(count(e.trip_id), 0) * 100, 0) / 100 AS avg_minutes
FROM trips_enriched e JOIN gold_riders r ON e.rider_id = r.rider_id
GROUP BY 1, 2
