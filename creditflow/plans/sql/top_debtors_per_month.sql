WITH r AS (@_disbursed),
s AS (SELECT period, debtor_tax_id, CAST(sum(amount_financed) AS DECIMAL(18,2)) AS financed FROM r GROUP BY period, debtor_tax_id)
SELECT period, CAST(rk AS INTEGER) AS rank, debtor_tax_id, financed
FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY financed DESC, debtor_tax_id ASC NULLS FIRST) AS rk FROM s)
WHERE rk <= 20
