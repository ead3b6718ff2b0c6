WITH o AS (@operations_base)
SELECT code, channel, disbursed_on, currency, financed,
       CASE WHEN disbursed_on IS NULL THEN NULL
            WHEN currency = 'USD' THEN CAST(round(financed * (SELECT f.rate FROM fx_daily f WHERE f.rate > 0 AND f.day <= last_day(o.disbursed_on) ORDER BY f.day DESC LIMIT 1), 2) AS DECIMAL(18,2))
            ELSE financed END AS financed_pen
FROM o
