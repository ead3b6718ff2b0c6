WITH f AS (@finished_loans)
SELECT lo.loan_id, lo.finished_on, f.finished_on_ledger
FROM loans lo LEFT JOIN f ON f.loan_id = lo.loan_id
WHERE (f.loan_id IS NOT NULL AND lo.finished_on IS DISTINCT FROM f.finished_on_ledger)
   OR (lo.finished_on IS NOT NULL AND f.finished_on_ledger IS NULL)
