WITH fx AS (SELECT rate FROM fx_daily WHERE rate > 0 AND day <= DATE '2025-12-31' ORDER BY day DESC LIMIT 1),
cur AS (@_current_ledger),
lending AS (
    SELECT 'lending' AS book, c.currency, c.due_on,
           greatest(coalesce(revised_principal, principal_due) + coalesce(deferred_principal, 0) + coalesce(revised_interest, interest_due)
                    + coalesce(deferred_interest, 0) - CASE WHEN paid_on > DATE '2025-12-31' THEN 0
                                                           ELSE coalesce(capital_paid, 0) + coalesce(interest_paid, 0) END, 0) AS owed
    FROM cur c JOIN loans l USING (loan_id)
    WHERE l.disbursed_on <= DATE '2025-12-31' AND NOT (coalesce(lower(trim(c.status)), '') = 'paid' AND coalesce(paid_on, DATE '2000-01-01') <= DATE '2025-12-31')
), o AS (SELECT c.code, c.disbursed_on, r.currency, r.due_date, coalesce(r.financing, r.financing_total) AS financed
         FROM (@resolve_clones) c JOIN requests r USING (code) JOIN (@operation_status) s USING (code)
         WHERE s.channel = 'online' AND s.period = 202512 AND s.status = 'open' AND r.status IN ('disbursed', 'finished')),
factoring AS (
    SELECT 'factoring' AS book, currency, coalesce(due_date, DATE '2025-12-31') AS due_on,
           greatest(coalesce(financed, 0) - coalesce((SELECT sum(d.capital) FROM (@decompose_payments) d JOIN payment_headers h USING (header_id)
               WHERE h.code = o.code AND d.paid_on >= o.disbursed_on AND d.paid_on <= DATE '2025-12-31'), 0), 0) AS owed
    FROM o
)
SELECT book, CAST(strftime(due_on, '%Y%m') AS INTEGER) AS period, count(*) AS items,
       sum(CASE WHEN currency = 'USD' THEN round(owed * (SELECT rate FROM fx), 2) ELSE owed END)::DECIMAL(18, 2) AS owed_pen
FROM (SELECT * FROM lending UNION ALL SELECT * FROM factoring) WHERE owed > 0 GROUP BY 1, 2
