-- uses: gold_riders, trip_times, gold_trips
SELECT * FROM gold_trips
