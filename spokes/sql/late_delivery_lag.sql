WITH deliveries AS (
    SELECT DISTINCT trip_id, ended_at, delivered_at FROM trips_late
)
, timed AS (
    SELECT d.*,
           EXISTS (SELECT 1 FROM trips_raw t WHERE t.trip_id = d.trip_id) AS known,
           CAST(floor(epoch(d.delivered_at)) - floor(epoch(
               CASE WHEN regexp_full_match(d.ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
                    THEN try_cast(replace(d.ended_at, 'T', ' ') AS TIMESTAMP) END)) AS BIGINT) AS lag
    FROM deliveries d
)
SELECT CAST(year(delivered_at AT TIME ZONE 'UTC') AS INTEGER) AS delivery_year,
       CAST(month(delivered_at AT TIME ZONE 'UTC') AS INTEGER) AS delivery_month,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS new_trips,
       CAST(count(lag) AS BIGINT) AS timed,
       round_even(CAST(sum(lag) AS DOUBLE) / nullif(count(lag), 0) / 3600.0 * 100, 0) / 100 AS avg_lag_hours,
       round_even(max(lag) / 3600.0 * 100, 0) / 100 AS max_lag_hours,
       round_even(100.0 * count(*) FILTER (WHERE lag <= 86400) / nullif(count(lag), 0) * 100, 0) / 100 AS within_day_pct
FROM timed
GROUP BY 1, 2
