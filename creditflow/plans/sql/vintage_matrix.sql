WITH p AS (@lending_panel),
lc AS (SELECT loan_id, principal, CAST(year(disbursed_on) * 100 + month(disbursed_on) AS INTEGER) AS cohort FROM loans),
o AS (SELECT cohort, CAST(sum(principal) AS DECIMAL(18,2)) AS originated FROM lc GROUP BY cohort)
SELECT lc.cohort, p.period, o.originated,
       CAST(sum(CASE WHEN p.dpd > 30 THEN p.balance ELSE 0 END) AS DECIMAL(18,2)) AS par30,
       CAST(sum(CASE WHEN p.dpd > 60 THEN p.balance ELSE 0 END) AS DECIMAL(18,2)) AS par60,
       CAST(sum(CASE WHEN p.dpd > 90 THEN p.balance ELSE 0 END) AS DECIMAL(18,2)) AS par90
FROM p JOIN lc ON lc.loan_id = p.loan_id JOIN o ON o.cohort = lc.cohort
GROUP BY lc.cohort, p.period, o.originated
