WITH p AS (@lending_panel),
lc AS (SELECT loan_id, principal, CAST(year(disbursed_on) * 100 + month(disbursed_on) AS INTEGER) AS cohort FROM loans),
o AS (SELECT cohort, CAST(sum(principal) AS DECIMAL(18,2)) AS originated FROM lc GROUP BY cohort),
l AS (SELECT lc.cohort, sum(p.balance) AS par30 FROM p JOIN lc ON lc.loan_id = p.loan_id
      WHERE p.period = 202512 AND p.dpd > 30 GROUP BY lc.cohort)
SELECT o.cohort, o.originated, CAST(coalesce(l.par30, 0) AS DECIMAL(18,2)) AS par30,
       CASE WHEN o.originated <> 0 THEN CAST(coalesce(l.par30, 0) AS DOUBLE) / CAST(o.originated AS DOUBLE) END AS ratio
FROM o LEFT JOIN l ON l.cohort = o.cohort
WHERE o.cohort <= 202512
