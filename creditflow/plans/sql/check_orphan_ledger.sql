SELECT 'ledger_loan' AS kind, loan_id AS id, count(*) AS rows FROM ledger
WHERE loan_id NOT IN (SELECT loan_id FROM loans) GROUP BY loan_id
UNION ALL
SELECT 'header_request', header_id, CAST(1 AS BIGINT) FROM payment_headers h
WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.request_id = h.request_id)
