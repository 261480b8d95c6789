-- uses: gold_riders, trip_times, gold_trips
, cohorts AS (
    SELECT DISTINCT rider_id, date_trunc('month', account_start_date) AS cohort
    FROM gold_riders WHERE account_start_date IS NOT NULL
)
, active AS (
    SELECT DISTINCT rider_id, date_trunc('month', CAST(started_at AS DATE)) AS active
    FROM gold_trips WHERE started_at IS NOT NULL
)
, sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY 1)
, offsets AS (SELECT * FROM (VALUES (1), (3), (6), (12)) t(k))
, covered AS (SELECT min(active) AS first_month, max(active) AS last_month FROM active)
, counted AS (
    SELECT s.cohort, o.k, s.n,
           CASE WHEN s.cohort + to_months(o.k) BETWEEN v.first_month AND v.last_month
                THEN (SELECT count(*) FROM cohorts c JOIN active a ON c.rider_id = a.rider_id
                      WHERE c.cohort = s.cohort AND a.active = s.cohort + to_months(o.k)) END AS retained
    FROM sizes s, offsets o, covered v
)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
       CAST(k AS INTEGER) AS offset_months, CAST(n AS BIGINT) AS cohort_riders,
       CAST(retained AS BIGINT) AS retained_riders,
       round_even(100.0 * retained / n * 100, 0) / 100 AS retention_pct
FROM counted
