-- uses: trip_times
SELECT CAST(started_at AS DATE) AS start_date, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(coalesce(sum(round((floor(epoch(ended_at)) - floor(epoch(started_at))) / 60.0) + 0e0), 0) AS DOUBLE) AS total_minutes
FROM trip_times WHERE started_at IS NOT NULL GROUP BY 1
