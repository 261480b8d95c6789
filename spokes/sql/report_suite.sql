-- uses: gold_riders, trip_times, gold_trips, trips_enriched, gold_payments, payments_enriched, rider_month_payments, rider_month_trips
SELECT 'ride_time_by_weekday' AS report_name, CAST(count(DISTINCT day_of_week) AS BIGINT) AS row_count FROM trips_enriched
UNION ALL SELECT 'ride_time_by_hour', CAST(count(DISTINCT start_hour) AS BIGINT) FROM trips_enriched
UNION ALL SELECT 'top_start_stations', CAST(least(10, count(DISTINCT start_station_id)) AS BIGINT) FROM trips_enriched
UNION ALL SELECT 'ride_time_by_age', CAST(count(DISTINCT rider_age) AS BIGINT) FROM trips_enriched
UNION ALL SELECT 'ride_time_by_membership', CAST(count(DISTINCT CASE WHEN r.is_member THEN 'Member' ELSE 'Casual' END) AS BIGINT)
    FROM trips_enriched e JOIN gold_riders r ON e.rider_id = r.rider_id
UNION ALL SELECT 'revenue_by_month', CAST(count(DISTINCT month) AS BIGINT) FROM payments_enriched
UNION ALL SELECT 'revenue_by_quarter', CAST(count(DISTINCT quarter) AS BIGINT) FROM payments_enriched
UNION ALL SELECT 'revenue_by_year', CAST(count(DISTINCT year) AS BIGINT) FROM payments_enriched
UNION ALL SELECT 'revenue_by_signup_age', CAST(count(DISTINCT age_at_account_start) AS BIGINT) FROM payments_enriched
UNION ALL SELECT 'rider_month_economics', CAST(count(*) AS BIGINT)
    FROM rider_month_payments p JOIN rider_month_trips t ON p.rider_id = t.rider_id AND p.year = t.year AND p.month = t.month
