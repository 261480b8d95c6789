SELECT rider_id, first_name, last_name, rider_address, birthday_date, account_start_date, account_end_date, is_member
FROM riders_raw
