WITH cur AS (@_current_ledger)
SELECT loan_id, max(paid_on) AS finished_on_ledger, CAST(count(DISTINCT instalment_no) AS INTEGER) AS instalments
FROM cur GROUP BY loan_id
HAVING bool_and(coalesce(lower(trim(status)) = 'paid', false))
