WITH w AS (@_waterfall)
SELECT code, CAST(days AS INTEGER) AS days, withholding, financing_share, advance_share, cost, fee, warranty,
       CAST(CASE WHEN product = 'confirming' THEN 0 ELSE warranty - cost END AS DECIMAL(18,2)) AS refund,
       CAST(round(CAST(CAST(invoice_net AS DOUBLE) * financing_share AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS published_principal
FROM w
