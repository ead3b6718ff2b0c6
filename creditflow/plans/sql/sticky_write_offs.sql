WITH p AS (@lending_provisions),
w AS (SELECT loan_id, min(period) FILTER (WHERE dpd > 150) AS wop FROM p GROUP BY loan_id)
SELECT p.loan_id, p.period, p.dpd, p.balance, w.wop AS write_off_period,
       coalesce(p.period >= w.wop, false) AS written_off,
       coalesce(p.period = w.wop, false) AS write_off_month,
       CAST(CASE WHEN p.period = w.wop THEN p.balance WHEN p.period > w.wop THEN 0
                 ELSE p.provision END AS DECIMAL(18,2)) AS provision_after,
       coalesce(p.period > w.wop AND p.dpd <= 30, false) AS cured
FROM p JOIN w ON p.loan_id = w.loan_id
