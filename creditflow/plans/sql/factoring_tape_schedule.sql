WITH w AS (@_waterfall)
SELECT code, due_date, financing_total AS principal, cost AS interest, warranty, fee,
       CAST(financing_total + cost + warranty AS DECIMAL(18,2)) AS amount
FROM w
