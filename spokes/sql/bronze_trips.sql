SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id FROM trips_raw
