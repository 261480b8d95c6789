SELECT
    p.payment_id,
    p.payment_date,
    p.payment_amount,
    p.rider_id,
    CAST(year(p.payment_date) AS INTEGER) AS year,
    CAST(quarter(p.payment_date) AS INTEGER) AS quarter,
    CAST(month(p.payment_date) AS INTEGER) AS month,
    monthname(p.payment_date) AS month_name,
    CAST(floor(date_diff('day', r.birthday_date, r.account_start_date) / 365.25e0) AS INTEGER) AS age_at_account_start,
    r.is_member,
    CAST(CASE WHEN month(p.payment_date) >= 10 THEN year(p.payment_date) + 1 ELSE year(p.payment_date) END AS INTEGER) AS fiscal_year_oct,
    CAST(CASE WHEN month(p.payment_date) >= 7 THEN year(p.payment_date) + 1 ELSE year(p.payment_date) END AS INTEGER) AS fiscal_year_jul,
    CAST(weekofyear(p.payment_date) AS INTEGER) AS iso_week
FROM gold_payments p
JOIN gold_riders r ON p.rider_id = r.rider_id
WHERE p.payment_date BETWEEN DATE '2013-02-01' AND DATE '2022-02-01'
