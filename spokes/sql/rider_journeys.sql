-- uses: trip_times
SELECT
    rider_id, min(started_at) AS journey_start, max(ended_at) AS journey_end, count(DISTINCT trip_id) AS trip_count,
    (list(start_station_id ORDER BY started_at, trip_id, start_station_id NULLS LAST))[1] AS start_station_id,
    (list(end_station_id ORDER BY ended_at DESC, trip_id, end_station_id NULLS LAST))[1] AS end_station_id
FROM (
    SELECT *, sum(CASE WHEN latest IS NULL OR started_at > latest + INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
              OVER (PARTITION BY rider_id ORDER BY started_at, ended_at, n) AS journey
    FROM (
        SELECT *, max(ended_at) OVER (PARTITION BY rider_id ORDER BY started_at, ended_at, n
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM (
            SELECT *, row_number() OVER () AS n FROM trip_times
            WHERE ended_at >= started_at AND rider_id IN (SELECT rider_id FROM riders_raw)
        )
    )
)
GROUP BY rider_id, journey
