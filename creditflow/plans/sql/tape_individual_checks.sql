WITH cur AS (@_current_ledger)
SELECT c.loan_id,
       CAST(coalesce(sum(coalesce(c.total_paid, 0)) FILTER (WHERE c.paid_on <= DATE '2025-12-31'), 0) AS DECIMAL(18,2)) AS total_paid,
       count(*) FILTER (WHERE c.paid_on <= DATE '2025-12-31' AND c.total_paid > 0) AS payments,
       CAST(greatest(lo.principal - coalesce(sum(coalesce(c.capital_paid, 0)) FILTER (WHERE c.paid_on <= DATE '2025-12-31'), 0), 0) AS DECIMAL(18,2)) AS remaining_principal,
       CAST(coalesce(greatest(date_diff('day', min(c.due_on) FILTER (WHERE c.paid_on IS NULL OR c.paid_on > DATE '2025-12-31'), DATE '2025-12-31'), 0), 0) AS INTEGER) AS dpd
FROM cur c JOIN loans lo ON lo.loan_id = c.loan_id
GROUP BY c.loan_id, lo.principal
