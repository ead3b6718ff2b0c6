WITH months AS (SELECT CAST(last_day(m) AS DATE) AS cut, CAST(strftime(m, '%Y%m') AS INTEGER) AS period
                FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m)),
f AS (SELECT period, cut, (SELECT f.rate FROM fx_daily f WHERE f.rate > 0 AND f.day <= m.cut ORDER BY f.day DESC LIMIT 1) AS rate
      FROM months m),
lo AS (SELECT l.loan_id, l.currency, l.principal, l.disbursed_on, d.finished_on_ledger
       FROM loans l LEFT JOIN (@finished_loans) d USING (loan_id) WHERE lower(trim(l.loan_type)) = 'mortgage'),
paid AS (SELECT c.loan_id, c.paid_on, c.instalment_no, coalesce(c.capital_paid, 0) AS capital, coalesce(c.interest_paid, 0) AS interest,
                c.scheduled_balance AS scheduled, CASE WHEN lo.currency = 'USD' THEN f.rate ELSE 1 END AS rate
         FROM (@_current_ledger) c JOIN lo USING (loan_id)
         LEFT JOIN f ON f.cut = last_day(c.paid_on) WHERE c.paid_on IS NOT NULL),
x AS (SELECT lo.loan_id, f.period, lo.currency, lo.principal, f.rate, f.cut, lo.finished_on_ledger,
             coalesce(sum(p.capital), 0) AS capital, coalesce(sum(p.capital * p.rate), 0) AS capital_pen,
             coalesce(sum(p.interest), 0) AS interest, coalesce(sum(p.interest * p.rate), 0) AS interest_pen,
             coalesce(arg_max(p.scheduled, (p.paid_on, p.instalment_no)), 0) AS scheduled,
             coalesce(arg_max(p.scheduled * p.rate, (p.paid_on, p.instalment_no)), 0) AS scheduled_pen
      FROM lo JOIN f ON f.cut >= lo.disbursed_on AND f.cut <= coalesce(last_day(lo.finished_on_ledger), DATE '2025-12-31')
      LEFT JOIN paid p ON p.loan_id = lo.loan_id AND p.paid_on <= f.cut
      GROUP BY ALL)
SELECT loan_id, period, currency, capital AS capital_paid, round(capital_pen, 2) AS capital_paid_pen,
       interest AS interest_paid, round(interest_pen, 2) AS interest_paid_pen,
       scheduled AS scheduled_balance, round(scheduled_pen, 2) AS scheduled_balance_pen,
       greatest(principal - capital, 0) AS balance,
       CASE WHEN currency = 'USD' THEN round(greatest(principal - capital, 0) * rate, 2) ELSE greatest(principal - capital, 0) END AS balance_pen,
       CASE WHEN last_day(finished_on_ledger) = cut THEN 'closed' ELSE 'open' END AS status
FROM x
