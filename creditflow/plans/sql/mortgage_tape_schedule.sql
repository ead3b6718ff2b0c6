WITH f AS (@_fixed)
SELECT loan_id, instalment_no, due_on AS due_date, instalment_fixed AS amount,
       principal_fixed AS principal_amount, interest AS interest_amount
FROM f WHERE due_on IS NOT NULL
