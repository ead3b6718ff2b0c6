WITH o AS (SELECT request_id, CAST(disbursed_at - INTERVAL 5 HOUR AS DATE) AS begun FROM requests
           WHERE status IN ('disbursed', 'finished') AND disbursed_at IS NOT NULL),
f AS (SELECT o.request_id, min(CAST(p.paid_at - INTERVAL 5 HOUR AS DATE)) AS paid FROM o JOIN payment_headers h USING (request_id)
      JOIN payments p USING (header_id) WHERE lower(trim(h.status)) <> 'cancelled' AND CAST(p.paid_at - INTERVAL 5 HOUR AS DATE) >= begun GROUP BY 1),
d AS (SELECT begun, CASE WHEN paid IS NOT NULL THEN
                 (SELECT count(*) FROM generate_series(begun + INTERVAL 1 DAY, paid, INTERVAL 1 DAY) t(x) WHERE isodow(x) < 6) END AS days
      FROM o LEFT JOIN f USING (request_id))
SELECT CAST(strftime(begun, '%Y%m') AS INTEGER) AS period, count(*) AS operations, count(days) AS paid, avg(days) AS mean_days,
       quantile_cont(days, 0.5)::DOUBLE AS median_days, max(days)::INTEGER AS max_days FROM d GROUP BY 1
