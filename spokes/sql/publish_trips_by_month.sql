-- uses: gold_riders, trip_times, gold_trips
SELECT *, CAST(year(started_at) AS INTEGER) AS start_year, CAST(month(started_at) AS INTEGER) AS start_month
FROM gold_trips
