WITH n AS (@_normalized),
r AS (
    SELECT loan_id, instalment_no, paid_on AS date,
           CAST(nullif(capital_paid, 0) AS DECIMAL(18,2)) AS principal_amount,
           CAST(nullif(interest_paid, 0) AS DECIMAL(18,2)) AS interest_amount,
           CAST(nullif(penalty_paid, 0) AS DECIMAL(18,2)) AS penalty_amount,
           CAST(nullif(renewed_amount, 0) AS DECIMAL(18,2)) AS renewed_amount
    FROM n WHERE paid_on IS NOT NULL AND year(paid_on) * 100 + month(paid_on) <= 202512
)
SELECT loan_id, instalment_no, date,
       CAST(coalesce(principal_amount, 0) + coalesce(interest_amount, 0) + coalesce(penalty_amount, 0)
            + coalesce(renewed_amount, 0) AS DECIMAL(18,2)) AS amount,
       principal_amount, interest_amount, penalty_amount, renewed_amount
FROM r
WHERE principal_amount IS NOT NULL OR interest_amount IS NOT NULL OR penalty_amount IS NOT NULL
   OR renewed_amount IS NOT NULL
