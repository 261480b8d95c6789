SELECT
    g.*,
    CAST(g.started_at AS DATE) AS start_date,
    CAST(dayofweek(g.started_at) + 1 AS INTEGER) AS day_of_week,
    dayname(g.started_at) AS day_name,
    CAST(hour(g.started_at) AS INTEGER) AS start_hour,
    CASE WHEN isodow(g.started_at) <= 5 THEN 'Y' ELSE 'N' END AS is_weekday
FROM gold_trips g
WHERE CAST(g.started_at AS DATE) BETWEEN DATE '2013-02-01' AND DATE '2022-02-01'
