SELECT rider_id, first_name, last_name, rider_address, birthday_date, account_start_date, account_end_date, is_member,
       CAST(NULL AS TIMESTAMP) AS updated_at
FROM (SELECT DISTINCT * FROM riders_raw) r
WHERE NOT EXISTS (SELECT 1 FROM rider_updates u WHERE u.rider_id = r.rider_id)
UNION ALL
SELECT rider_id, first_name, last_name, rider_address, birthday_date, account_start_date, account_end_date, is_member,
       CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY updated_at DESC) AS rn FROM rider_updates) u
WHERE rn = 1
