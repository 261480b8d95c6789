-- uses: gold_riders, gold_payments, payments_enriched
, m AS (SELECT CAST(sum(CAST(r AS DECIMAL(22, 2))) AS DOUBLE) AS t FROM (SELECT round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) * 100, 0) / 100 AS r FROM payments_enriched GROUP BY month, month_name))
, q AS (SELECT CAST(sum(CAST(r AS DECIMAL(22, 2))) AS DOUBLE) AS t FROM (SELECT round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) * 100, 0) / 100 AS r FROM payments_enriched GROUP BY quarter))
, y AS (SELECT CAST(sum(CAST(r AS DECIMAL(22, 2))) AS DOUBLE) AS t FROM (SELECT round_even(CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) * 100, 0) / 100 AS r FROM payments_enriched GROUP BY year))
, e AS (SELECT CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) AS t FROM payments_enriched)
SELECT coalesce(m.t, 0) AS by_month, coalesce(q.t, 0) AS by_quarter, coalesce(y.t, 0) AS by_year, e.t AS enriched_total,
       greatest(coalesce(m.t, 0), coalesce(q.t, 0), coalesce(y.t, 0), e.t)
         - least(coalesce(m.t, 0), coalesce(q.t, 0), coalesce(y.t, 0), e.t) <= 0.005 AS all_equal
FROM m, q, y, e
