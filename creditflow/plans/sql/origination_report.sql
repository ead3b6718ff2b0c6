WITH r AS (@_disbursed)
SELECT period, currency, count(*) AS operations, CAST(sum(amount_financed) AS DECIMAL(18,2)) AS financed,
       CAST(sum(commission) AS DECIMAL(18,2)) AS commission
FROM r GROUP BY period, currency
