WITH s AS (@sticky_write_offs),
p AS (@lending_panel),
b AS (SELECT loan_id, balance AS bawo FROM s WHERE write_off_month)
SELECT s.loan_id, s.period, CAST(b.bawo AS DECIMAL(18,2)) AS balance_at_write_off,
       CAST(greatest(b.bawo - s.balance, 0) AS DECIMAL(18,2)) AS recovered_to_date,
       CAST(CASE WHEN s.write_off_month THEN 0
                 ELSE cur.capital_paid_cum - coalesce(prev.capital_paid_cum, 0) END AS DECIMAL(18,2))
           AS monthly_recovery
FROM s
JOIN b ON b.loan_id = s.loan_id
JOIN p cur ON cur.loan_id = s.loan_id AND cur.period = s.period
LEFT JOIN p prev ON prev.loan_id = s.loan_id
     AND prev.cut = CAST(date_trunc('month', cur.cut) - INTERVAL 1 DAY AS DATE)
WHERE s.written_off
