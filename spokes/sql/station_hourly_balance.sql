-- uses: gold_riders, trip_times, gold_trips
, hourly AS (
    SELECT station_id, day, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
    FROM (
        SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day, CAST(hour(started_at) AS INTEGER) AS hour, 1 AS dep, 0 AS arr
        FROM gold_trips WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
        UNION ALL
        SELECT end_station_id, CAST(ended_at AS DATE), CAST(hour(ended_at) AS INTEGER), 0, 1
        FROM gold_trips WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
    )
    GROUP BY 1, 2, 3
)
SELECT h.station_id, h.day, h.hour, h.departures, h.arrivals, h.arrivals - h.departures AS net_flow,
       CAST((SELECT sum(e.arrivals - e.departures) FROM hourly e
             WHERE e.station_id = h.station_id AND e.day = h.day AND e.hour <= h.hour) AS BIGINT) AS running_net
FROM hourly h
