WITH p AS (
    SELECT loan_id, balance, cut,
           CASE WHEN dpd <= 0 THEN '0' WHEN dpd <= 7 THEN '1-7' WHEN dpd <= 14 THEN '8-14'
                WHEN dpd <= 30 THEN '15-30' WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90'
                WHEN dpd <= 120 THEN '91-120' WHEN dpd <= 180 THEN '121-180' ELSE '>180' END AS band
    FROM (@lending_panel) WHERE balance > 0
),
m AS (
    SELECT CAST(strftime(a.cut + INTERVAL 1 DAY, '%Y%m') AS INTEGER) AS period, a.band AS from_band,
           coalesce(b.band, 'paid') AS to_band, count(*) AS loans, sum(a.balance) AS balance
    FROM p a LEFT JOIN p b ON a.loan_id = b.loan_id AND b.cut = last_day(a.cut + INTERVAL 1 DAY)
    WHERE a.cut < DATE '2025-12-31' GROUP BY 1, 2, 3
)
SELECT period, from_band, to_band, loans, balance,
       CAST(balance AS DOUBLE) / CAST(sum(balance) OVER (PARTITION BY period, from_band) AS DOUBLE) AS share
FROM m
