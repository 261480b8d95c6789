-- uses: gold_riders
SELECT * FROM gold_riders
