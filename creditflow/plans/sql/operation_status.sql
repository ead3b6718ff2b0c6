WITH months AS (SELECT CAST(last_day(m) AS DATE) AS cut, CAST(strftime(m, '%Y%m') AS INTEGER) AS period
                FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m)),
o AS (SELECT c.code, c.disbursed_on, coalesce(r.financing, r.financing_total) AS financed
      FROM (@resolve_clones) c JOIN (SELECT DISTINCT code, financing, financing_total FROM requests
                                     WHERE status IN ('disbursed', 'finished')) r USING (code)),
p AS (SELECT o.code, d.paid_on, d.capital, lower(trim(h.status)) = 'finished' AS finished
      FROM (@decompose_payments) d JOIN payment_headers h USING (header_id) JOIN o ON o.code = h.code
      WHERE d.paid_on >= o.disbursed_on),
e AS (SELECT code, max(paid_on) AS last_paid FROM p GROUP BY code HAVING bool_or(finished)),
w AS (SELECT code, min(period) FILTER (lower(trim(list_type)) = 'write_off') AS lost,
             min(period) FILTER (lower(trim(list_type)) = 'forgiven') AS forgiven
      FROM watch_lists WHERE code IS NOT NULL GROUP BY code),
online AS (
    SELECT o.code, 'online' AS channel, m.period,
           CASE WHEN last_day(e.last_paid) = m.cut THEN 'closed'
                WHEN m.period >= 202405 AND abs(o.financed - coalesce(
                     (SELECT sum(capital) FROM p WHERE p.code = o.code AND p.paid_on <= m.cut), 0)) < 1 THEN 'closed'
                WHEN m.period >= w.lost THEN 'written_off'
                WHEN m.period > w.forgiven THEN 'forgiven'
                ELSE 'open' END AS status
    FROM o LEFT JOIN e USING (code) LEFT JOIN w USING (code)
    JOIN months m ON m.cut >= o.disbursed_on AND m.cut <= coalesce(last_day(e.last_paid), DATE '2025-12-31')
),
d AS (SELECT trim(auction_code) AS code, *, CAST(closed_at - INTERVAL 5 HOUR AS DATE) AS closed_on FROM deals
      WHERE auction_code IS NOT NULL),
bought AS (SELECT *, 'repurchase' AS channel, purchased_on AS start_on FROM d
           WHERE purchased_on IS NOT NULL AND (pipeline = 'compra_interna' OR repurchased)),
crm AS (SELECT *, 'offline' AS channel, disbursed_on AS start_on FROM d
        WHERE length(trim(deal_name)) > 10 AND lower(trim(stage)) IN ('disbursed', 'closed')
          AND code NOT IN (SELECT code FROM requests WHERE code IS NOT NULL)
          AND code NOT IN (SELECT code FROM bought)),
firsts AS (SELECT code, channel, start_on, closed_on FROM (SELECT * FROM bought UNION ALL SELECT * FROM crm)
           QUALIFY row_number() OVER (PARTITION BY channel, code ORDER BY deal_id) = 1)
SELECT code, channel, period, status FROM online
UNION ALL
SELECT f.code, f.channel, m.period, CASE WHEN last_day(f.closed_on) = m.cut THEN 'closed' ELSE 'open' END
FROM firsts f JOIN months m ON m.cut >= f.start_on AND m.cut <= coalesce(last_day(f.closed_on), DATE '2025-12-31')
