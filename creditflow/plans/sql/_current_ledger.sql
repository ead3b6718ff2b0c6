SELECT DISTINCT l.* FROM ledger l
JOIN (SELECT loan_id, max(loaded_at) AS mx FROM ledger GROUP BY loan_id) m
  ON l.loan_id = m.loan_id AND l.loaded_at = m.mx
WHERE l.loan_id IN (SELECT loan_id FROM loans)
