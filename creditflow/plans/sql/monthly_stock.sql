WITH r AS (@_disbursed),
closes AS (
    SELECT h.request_id, max(CAST(p.paid_at - INTERVAL 5 HOUR AS DATE)) AS closed_on
    FROM payments p JOIN payment_headers h ON h.header_id = p.header_id
    WHERE lower(trim(h.status)) = 'finished' GROUP BY h.request_id
),
ops AS (SELECT r.local_disbursed_on AS opened, c.closed_on AS closed, r.amount_financed FROM r LEFT JOIN closes c ON c.request_id = r.request_id),
months AS (
    SELECT CAST(last_day(m) AS DATE) AS me
    FROM unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS t(m)
)
SELECT CAST(year(me) * 100 + month(me) AS INTEGER) AS period,
       count(o.opened) AS operations, CAST(coalesce(sum(o.amount_financed), 0) AS DECIMAL(18,2)) AS financed
FROM months LEFT JOIN ops o
  ON (o.opened <= me AND (o.closed IS NULL OR o.closed > me))
  OR (date_trunc('month', o.opened) = date_trunc('month', me) AND date_trunc('month', o.closed) = date_trunc('month', me))
GROUP BY me
