-- uses: rider_states, trip_times
SELECT
    t.trip_id,
    t.started_at,
    t.rider_id,
    CASE lower(s.is_member) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_member,
    CAST(floor(date_diff('day',
        CASE WHEN regexp_full_match(s.birthday_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s.birthday_date AS DATE) END,
        CAST(t.started_at AS DATE)) / 365.25e0) AS INTEGER) AS age_at_start,
    CAST(round((floor(epoch(t.ended_at)) - floor(epoch(t.started_at))) / 60.0) + 0e0 AS DOUBLE) AS trip_duration_min
FROM trip_times t
JOIN rider_states s ON s.rider_id = t.rider_id
WHERE t.started_at IS NOT NULL
  AND (s.valid_from IS NULL OR s.valid_from <= t.started_at)
  AND (s.valid_to IS NULL OR t.started_at < s.valid_to)
