WITH p AS (@lending_panel),
g AS (
    SELECT period, CAST(sum(balance) AS DECIMAL(18,2)) AS total,
           CAST(sum(CASE WHEN dpd > 0 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS late,
           CAST(sum(CASE WHEN dpd BETWEEN 1 AND 30 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS b1_30,
           CAST(sum(CASE WHEN dpd BETWEEN 31 AND 60 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS b31_60,
           CAST(sum(CASE WHEN dpd BETWEEN 61 AND 90 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS b61_90,
           CAST(sum(CASE WHEN dpd BETWEEN 91 AND 120 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS b91_120,
           CAST(sum(CASE WHEN dpd > 120 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS b120_plus
    FROM p GROUP BY period
)
SELECT *, CASE WHEN total <> 0 THEN CAST(b120_plus AS DOUBLE) / CAST(total AS DOUBLE) END AS share_over_120
FROM g
