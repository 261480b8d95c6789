SELECT
    rider_id,
    first_name,
    last_name,
    rider_address,
    CASE WHEN regexp_full_match(birthday_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(birthday_date AS DATE) END AS birthday_date,
    CASE WHEN regexp_full_match(account_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(account_start_date AS DATE) END AS account_start_date,
    CASE WHEN regexp_full_match(account_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(account_end_date AS DATE) END AS account_end_date,
    CASE lower(is_member) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_member
FROM riders_raw
