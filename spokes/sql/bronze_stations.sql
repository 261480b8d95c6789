SELECT station_id, station_name, station_lat, station_long FROM stations_raw
