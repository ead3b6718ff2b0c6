WITH ch AS (@tape_individual_checks),
io AS (SELECT loan_id, sum(coalesce(interest_due, 0) - coalesce(interest_paid, 0)) AS open_interest
       FROM (@_current_ledger) GROUP BY loan_id),
j AS (SELECT ch.*, lo.customer_id, lo.principal, io.open_interest FROM ch JOIN loans lo ON lo.loan_id = ch.loan_id
      LEFT JOIN io ON io.loan_id = ch.loan_id)
SELECT 'loans' AS metric, CAST(count(*) AS DOUBLE) AS value FROM j
UNION ALL SELECT 'customers', CAST(count(DISTINCT trim(customer_id)) AS DOUBLE) FROM j
UNION ALL SELECT 'closed', CAST(count(*) FILTER (WHERE remaining_principal = 0) AS DOUBLE) FROM j
UNION ALL SELECT 'over_90', CAST(count(*) FILTER (WHERE dpd > 90) AS DOUBLE) FROM j
UNION ALL SELECT 'repaid', CAST(coalesce(sum(total_paid), 0) AS DOUBLE) FROM j
UNION ALL SELECT 'principal_issued', CAST(coalesce(sum(principal), 0) AS DOUBLE) FROM j
UNION ALL SELECT 'principal_remaining', CAST(coalesce(sum(remaining_principal), 0) AS DOUBLE) FROM j
UNION ALL SELECT 'interest_remaining', CAST(coalesce(sum(open_interest) FILTER (WHERE remaining_principal > 0), 0) AS DOUBLE) FROM j
UNION ALL SELECT 'discounts', CAST(0 AS DOUBLE)
UNION ALL SELECT 'fees', CAST(0 AS DOUBLE)
