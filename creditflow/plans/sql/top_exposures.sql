WITH r AS (@_disbursed),
s AS (SELECT debtor_tax_id, CAST(sum(amount_financed) AS DECIMAL(18,2)) AS financed FROM r WHERE period = 202512 GROUP BY debtor_tax_id)
SELECT debtor_tax_id, financed, CAST(rk AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY financed DESC, debtor_tax_id ASC NULLS FIRST) AS rk FROM s)
WHERE rk <= 10
