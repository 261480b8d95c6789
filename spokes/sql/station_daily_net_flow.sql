-- uses: gold_riders, trip_times, gold_trips
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM (
    SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day, 1 AS dep, 0 AS arr
    FROM gold_trips WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
    UNION ALL
    SELECT end_station_id, CAST(ended_at AS DATE), 0, 1
    FROM gold_trips WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
)
GROUP BY 1, 2
