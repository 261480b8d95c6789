SELECT *, valid_to IS NULL AS is_current
FROM (
    SELECT s.*,
           (SELECT min(u.updated_at) AT TIME ZONE 'UTC' FROM rider_updates u
            WHERE u.rider_id = s.rider_id
              AND (s.valid_from IS NULL OR u.updated_at AT TIME ZONE 'UTC' > s.valid_from)) AS valid_to
    FROM (
        SELECT DISTINCT *, CAST(NULL AS TIMESTAMP) AS valid_from FROM riders_raw
        UNION ALL
        SELECT DISTINCT ON (rider_id, updated_at) * EXCLUDE (updated_at), updated_at AT TIME ZONE 'UTC' FROM rider_updates
    ) s
)
