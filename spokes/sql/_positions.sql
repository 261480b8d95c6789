SELECT station_id, any_value(station_lat) AS lat, any_value(station_long) AS long
FROM gold_stations
WHERE station_lat BETWEEN -90 AND 90 AND station_long BETWEEN -180 AND 180 AND station_lat <> 0 AND station_long <> 0
GROUP BY station_id
HAVING count(DISTINCT station_lat) = 1 AND count(DISTINCT station_long) = 1
