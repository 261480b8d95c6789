SELECT trip_id, rider_id, started_at,
       CASE WHEN rider_id IS NULL THEN 'missing_rider' ELSE 'unknown_rider' END AS reason
FROM trips_raw t
WHERE rider_id IS NULL OR NOT EXISTS (SELECT 1 FROM riders_raw r WHERE r.rider_id = t.rider_id)
