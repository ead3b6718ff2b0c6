WITH p AS (@lending_panel),
lc AS (SELECT *, CASE WHEN is_extension THEN contract_id || '-E' ELSE contract_id END AS cohort FROM loans),
attrs AS (
    SELECT cohort, min(disbursed_on) AS first_disbursed_on, max(principal) AS amount
    FROM lc GROUP BY cohort
),
cur AS (
    SELECT cohort, currency FROM (
        SELECT cohort, currency,
               row_number() OVER (PARTITION BY cohort ORDER BY disbursed_on DESC, loan_id) AS rn
        FROM lc) WHERE rn = 1
),
months AS (
    SELECT a.cohort, CAST(last_day(t.m) AS DATE) AS cut
    FROM attrs a, unnest(generate_series(CAST(date_trunc('month', a.first_disbursed_on) AS TIMESTAMP),
                                         TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS t(m)
),
live AS (
    SELECT cohort, period, loan_id, balance, dpd FROM (
        SELECT lc.cohort, p.period, p.loan_id, p.balance, p.dpd,
               row_number() OVER (PARTITION BY lc.cohort, p.period ORDER BY p.loan_id) AS rn
        FROM p JOIN lc ON lc.loan_id = p.loan_id WHERE p.balance > 0) WHERE rn = 1
)
SELECT m.cohort, CAST(year(m.cut) * 100 + month(m.cut) AS INTEGER) AS period, a.first_disbursed_on,
       a.amount, c.currency, l.loan_id,
       CAST(coalesce(l.balance, 0) AS DECIMAL(18,2)) AS balance,
       CAST(CASE WHEN l.dpd > 30 THEN l.balance ELSE 0 END AS DECIMAL(18,2)) AS par30
FROM months m JOIN attrs a ON a.cohort = m.cohort JOIN cur c ON c.cohort = m.cohort
LEFT JOIN live l ON l.cohort = m.cohort AND l.period = year(m.cut) * 100 + month(m.cut)
