WITH o AS (@origination_report),
t AS (SELECT period, CAST(sum(financed) AS DECIMAL(18,2)) AS total FROM o GROUP BY period)
SELECT o.period, o.currency, o.financed, CAST(o.financed AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM o JOIN t ON t.period = o.period
UNION ALL
SELECT period, 'ALL', total, 1.0 FROM t
