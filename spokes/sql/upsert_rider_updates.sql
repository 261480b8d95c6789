-- uses: upserted_riders
SELECT * FROM upserted_riders
