WITH p AS (SELECT DISTINCT ON (payment_id) *, CAST(paid_at - INTERVAL 5 HOUR AS DATE) AS paid_on, CAST(recorded_at - INTERVAL 5 HOUR AS DATE) AS recorded_on
           FROM payments WHERE paid_at IS NOT NULL)
SELECT paid_on, currency, count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS amount, sum(capital_paid)::DECIMAL(18, 2) AS capital,
       sum(CASE WHEN date_trunc('month', recorded_on) > date_trunc('month', paid_on) THEN amount ELSE 0 END)::DECIMAL(18, 2) AS late_amount
FROM p GROUP BY 1, 2
