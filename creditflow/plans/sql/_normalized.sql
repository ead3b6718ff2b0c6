SELECT c.*, lo.principal AS loan_principal,
       CAST(coalesce(c.revised_principal, c.principal_due) + coalesce(c.deferred_principal, 0) AS DECIMAL(18,2)) AS principal,
       CAST(coalesce(c.revised_interest, c.interest_due) + coalesce(c.deferred_interest, 0) AS DECIMAL(18,2)) AS interest,
       CAST(coalesce(c.revised_balance, c.scheduled_balance) AS DECIMAL(18,2)) AS balance,
       (SELECT f.rate FROM fx_daily f WHERE f.rate > 0 AND f.day <= last_day(lo.disbursed_on)
        ORDER BY f.day DESC LIMIT 1) AS rate
FROM (@_current_ledger) c JOIN loans lo ON lo.loan_id = c.loan_id
