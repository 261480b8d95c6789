-- uses: gold_riders, trip_times, gold_trips, trips_enriched
SELECT year, month, member_minutes, casual_minutes,
       round_even(100 * member_minutes / nullif(member_minutes + casual_minutes, 0) * 100, 0) / 100 AS member_share_pct
FROM (
    SELECT CAST(year(e.start_date) AS INTEGER) AS year, CAST(month(e.start_date) AS INTEGER) AS month,
           CAST(coalesce(sum(CASE WHEN r.is_member THEN e.trip_duration_min END), 0) AS DOUBLE) AS member_minutes,
           CAST(coalesce(sum(CASE WHEN r.is_member IS NOT TRUE THEN e.trip_duration_min END), 0) AS DOUBLE) AS casual_minutes
    FROM trips_enriched e JOIN gold_riders r ON e.rider_id = r.rider_id
    GROUP BY 1, 2
)
