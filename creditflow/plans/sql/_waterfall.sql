SELECT *,
       CAST(CASE WHEN product = 'confirming' THEN 0 ELSE greatest(invoice_net - advance - fee - cost, 0) END AS DECIMAL(18,2)) AS warranty
FROM (
    SELECT code, product, due_date, financing_total, invoice_net, advance, days,
           CAST(invoice_nominal - invoice_net AS DECIMAL(18,2)) AS withholding,
           least(CAST(financing_total AS DOUBLE) / CAST(invoice_net AS DOUBLE), 1.0) AS financing_share,
           CAST(advance AS DOUBLE) / CAST(financing_total AS DOUBLE) AS advance_share,
           CAST(round(CAST(CAST(financing_total AS DOUBLE) * (power(1 + interest_rate, days / 30.0) - 1) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS cost,
           CAST(financing_total - advance AS DECIMAL(18,2)) AS fee
    FROM (SELECT *, date_diff('day', CAST(disbursed_at - INTERVAL 5 HOUR AS DATE), due_date) AS days FROM requests) q
    WHERE status IN ('disbursed', 'finished') AND advance <= financing_total
      AND disbursed_at IS NOT NULL AND due_date IS NOT NULL
)
