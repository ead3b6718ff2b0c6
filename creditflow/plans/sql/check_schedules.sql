WITH f AS (@_fixed),
per AS (
    SELECT f.loan_id, bool_or(f.fixed) AS final_gap,
           sum(f.total_paid) > 2 * sum(f.instalment) AS over_collected,
           sum(f.principal) < max(f.loan_principal) - 1 AS below_principal
    FROM f GROUP BY f.loan_id
),
loads AS (SELECT loan_id, loaded_at, count(DISTINCT instalment_no) AS n FROM ledger GROUP BY loan_id, loaded_at),
ch AS (
    SELECT loan_id,
           (SELECT n FROM loads l2 WHERE l2.loan_id = l.loan_id ORDER BY loaded_at LIMIT 1)
        <> (SELECT n FROM loads l3 WHERE l3.loan_id = l.loan_id ORDER BY loaded_at DESC LIMIT 1) AS changed
    FROM (SELECT DISTINCT loan_id FROM loads) l
)
SELECT loan_id, 'final_gap' AS test FROM per WHERE final_gap
UNION ALL SELECT loan_id, 'over_collected' FROM per WHERE over_collected
UNION ALL SELECT loan_id, 'below_principal' FROM per WHERE below_principal
UNION ALL SELECT loan_id, 'count_changed' FROM ch WHERE changed
