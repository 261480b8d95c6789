-- uses: gold_riders, merged_trips
, typed AS (
    SELECT
        trip_id,
        CASE WHEN regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
             THEN try_cast(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS started_at,
        CASE WHEN regexp_full_match(ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
             THEN try_cast(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS ended_at,
        rider_id
    FROM merged_trips
)
, rides AS (
    SELECT t.trip_id, t.started_at,
           round((floor(epoch(t.ended_at)) - floor(epoch(t.started_at))) / 60.0) + 0e0 AS trip_duration_min
    FROM typed t JOIN gold_riders r ON t.rider_id = r.rider_id
    WHERE CAST(t.started_at AS DATE) BETWEEN DATE '2013-02-01' AND DATE '2022-02-01'
)
SELECT CAST(dayofweek(started_at) + 1 AS INTEGER) AS day_of_week, dayname(started_at) AS day_name,
       CAST(coalesce(sum(trip_duration_min), 0) AS DOUBLE) AS total_minutes,
       CAST(count(trip_id) AS BIGINT) AS trip_count,
       round_even(coalesce(sum(trip_duration_min), 0) / nullif(count(trip_id), 0) * 100, 0) / 100 AS avg_minutes
FROM rides GROUP BY 1, 2
