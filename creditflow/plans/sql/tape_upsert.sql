SELECT DISTINCT l.loan_id, l.instalment_no, l.loaded_at, l.due_on, l.paid_on, l.principal_due, l.capital_paid, l.status
FROM ledger l
JOIN (SELECT loan_id, max(loaded_at) AS mx FROM ledger GROUP BY loan_id) m
  ON l.loan_id = m.loan_id AND l.loaded_at = m.mx
