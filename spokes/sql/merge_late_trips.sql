-- uses: merged_trips
SELECT * FROM merged_trips
