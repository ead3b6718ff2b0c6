WITH d AS (@_decomposed),
j AS (
    SELECT d.*, r.code, r.currency AS op_currency, CAST(d.paid_at - INTERVAL 5 HOUR AS DATE) AS paid_on,
           CAST(CASE WHEN coalesce(d.interest_paid, 0) = 0 AND coalesce(d.capital_paid, 0) = 0 AND d.guarantee = 0
                     THEN coalesce(d.capital_with_interest, 0) - coalesce(d.quoted_interest, 0)
                     ELSE coalesce(d.capital_paid, 0) END AS DECIMAL(18,2)) AS capital
    FROM d JOIN payment_headers h ON h.header_id = d.header_id JOIN requests r ON r.request_id = h.request_id
    WHERE d.paid_at IS NOT NULL
),
k AS (
    SELECT *, CAST(capital + interest + guarantee AS DECIMAL(18,2)) AS amt,
           (SELECT f.rate FROM fx_daily f WHERE f.rate > 0 AND f.day <= last_day(j.paid_on) ORDER BY f.day DESC LIMIT 1) AS rate
    FROM j WHERE year(paid_on) * 100 + month(paid_on) <= 202512
)
SELECT payment_id, code, paid_on, capital, CAST(interest AS DECIMAL(18,2)) AS interest, guarantee, amt AS amount,
       CASE WHEN op_currency = 'USD' THEN CAST(round(amt * rate, 2) AS DECIMAL(18,2)) ELSE amt END AS amount_pen
FROM k
