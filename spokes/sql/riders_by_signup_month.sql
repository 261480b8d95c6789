-- uses: gold_riders
SELECT CAST(year(account_start_date) AS INTEGER) AS year, CAST(month(account_start_date) AS INTEGER) AS month,
       CAST(count(DISTINCT rider_id) AS BIGINT) AS rider_count,
       CAST(count(DISTINCT CASE WHEN is_member THEN rider_id END) AS BIGINT) AS member_count
FROM gold_riders WHERE account_start_date IS NOT NULL GROUP BY 1, 2
