SELECT n.*,
       CAST(CASE WHEN n.instalment_no = m.mx AND n.balance - n.principal > 50
                 THEN n.principal + (n.balance - n.principal) ELSE n.principal END AS DECIMAL(18,2)) AS principal_fixed,
       CAST(CASE WHEN n.instalment_no = m.mx AND n.balance - n.principal > 50
                 THEN n.instalment + (n.balance - n.principal) ELSE n.instalment END AS DECIMAL(18,2)) AS instalment_fixed,
       coalesce(n.instalment_no = m.mx AND n.balance - n.principal > 50, false) AS fixed
FROM (@_normalized) n
JOIN (SELECT loan_id, max(instalment_no) AS mx FROM (@_current_ledger) GROUP BY loan_id) m
  ON m.loan_id = n.loan_id
