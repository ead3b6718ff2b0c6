WITH r AS (@_disbursed)
SELECT code, seller_tax_id, CAST(seq AS INTEGER) AS seq, CASE WHEN seq = 1 THEN 'new' ELSE 'recurrent' END AS kind
FROM (SELECT code, seller_tax_id, row_number() OVER (PARTITION BY seller_tax_id ORDER BY disbursed_at, code) AS seq FROM r)
