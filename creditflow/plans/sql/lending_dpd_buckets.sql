WITH p AS (@lending_panel),
b AS (
    SELECT period, balance,
           CASE WHEN dpd <= 0 THEN '0' WHEN dpd <= 7 THEN '1-7' WHEN dpd <= 14 THEN '8-14'
                WHEN dpd <= 30 THEN '15-30' WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90'
                WHEN dpd <= 120 THEN '91-120' WHEN dpd <= 180 THEN '121-180' ELSE '>180' END AS band
    FROM p WHERE balance > 0
),
g AS (SELECT period, band, count(*) AS loans, CAST(sum(balance) AS DECIMAL(18,2)) AS balance FROM b GROUP BY period, band)
SELECT period, band, loans, balance,
       CAST(balance AS DOUBLE) / CAST(sum(balance) OVER (PARTITION BY period) AS DOUBLE) AS share
FROM g
