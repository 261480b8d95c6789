-- uses: gold_riders, trip_times, gold_trips, trips_enriched
, w AS (SELECT sum(m) AS m, sum(n) AS n FROM (SELECT coalesce(sum(trip_duration_min), 0) AS m, count(trip_id) AS n FROM trips_enriched GROUP BY day_of_week, day_name))
, h AS (SELECT sum(m) AS m, sum(n) AS n FROM (SELECT coalesce(sum(trip_duration_min), 0) AS m, count(trip_id) AS n FROM trips_enriched GROUP BY start_hour))
SELECT CAST(coalesce(w.m, 0) AS DOUBLE) AS weekday_minutes, CAST(coalesce(h.m, 0) AS DOUBLE) AS hour_minutes,
       CAST(coalesce(w.n, 0) AS BIGINT) AS weekday_trips, CAST(coalesce(h.n, 0) AS BIGINT) AS hour_trips,
       coalesce(w.m, 0) = coalesce(h.m, 0) AND coalesce(w.n, 0) = coalesce(h.n, 0) AS all_equal
FROM w, h
