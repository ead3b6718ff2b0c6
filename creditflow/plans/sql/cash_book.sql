WITH r AS (
    SELECT account, voucher, currency, @_cash_date{issued_text} AS issued_on,
           coalesce(@_cash_amount{inflow}, 0) AS inflow, coalesce(@_cash_amount{outflow}, 0) AS outflow
    FROM cash_rows
),
k AS (
    SELECT *, CAST(year(issued_on) * 100 + month(issued_on) AS INTEGER) AS period,
           CAST(CASE WHEN inflow <> 0 THEN inflow ELSE -outflow END AS DECIMAL(18,2)) AS amount,
           (SELECT f.rate FROM fx_daily f WHERE f.rate > 0 AND f.day <= last_day(r.issued_on) ORDER BY f.day DESC LIMIT 1) AS rate
    FROM r WHERE issued_on IS NOT NULL
)
SELECT account, voucher, issued_on, period, currency, amount,
       CASE WHEN currency = 'USD' THEN CAST(round(amount * rate, 2) AS DECIMAL(18,2)) ELSE amount END AS amount_pen
FROM k
