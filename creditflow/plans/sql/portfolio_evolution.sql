WITH p AS (@lending_provisions),
g AS (
    SELECT period, count(*) AS loans, CAST(sum(balance) AS DECIMAL(18,2)) AS balance,
           CAST(sum(CASE WHEN dpd > 30 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS par30,
           CAST(sum(CASE WHEN dpd > 60 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS par60,
           CAST(sum(CASE WHEN dpd > 90 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS par90,
           CAST(sum(provision) AS DECIMAL(18,2)) AS provision
    FROM p WHERE balance > 0 GROUP BY period
)
SELECT period, loans, balance, par30, par60, par90,
       CAST(par30 AS DOUBLE) / CAST(balance AS DOUBLE) AS ratio30,
       CAST(par60 AS DOUBLE) / CAST(balance AS DOUBLE) AS ratio60,
       CAST(par90 AS DOUBLE) / CAST(balance AS DOUBLE) AS ratio90,
       provision
FROM g
