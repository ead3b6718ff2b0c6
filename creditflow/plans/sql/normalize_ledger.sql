WITH n AS (@_normalized)
SELECT loan_id, instalment_no, due_on, paid_on, principal, interest, balance,
       CASE WHEN currency = 'USD' THEN CAST(round(principal * rate, 2) AS DECIMAL(18,2)) ELSE principal END AS principal_pen,
       CASE WHEN currency = 'USD' THEN CAST(round(interest * rate, 2) AS DECIMAL(18,2)) ELSE interest END AS interest_pen,
       CASE WHEN currency = 'USD' THEN CAST(round(balance * rate, 2) AS DECIMAL(18,2)) ELSE balance END AS balance_pen
FROM n
