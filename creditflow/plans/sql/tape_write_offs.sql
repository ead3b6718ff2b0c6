WITH p AS (@lending_panel),
cur AS (@_current_ledger),
e AS (SELECT entry_id, contract_id, period, make_date(period // 100, period % 100, 1) AS write_off_on
      FROM watch_lists WHERE list_type = 'write_off' AND contract_id IS NOT NULL),
c AS (SELECT e.entry_id, lo.loan_id, e.write_off_on, p.balance
      FROM e JOIN loans lo ON lo.contract_id = e.contract_id AND lo.disbursed_on <= e.write_off_on
      JOIN p ON p.loan_id = lo.loan_id AND p.period = e.period
      WHERE p.balance > 0)
SELECT c.entry_id, c.loan_id, c.write_off_on, c.balance,
       CAST(coalesce((SELECT sum(coalesce(total_paid, 0)) FROM cur
                      WHERE cur.loan_id = c.loan_id AND cur.paid_on >= c.write_off_on), 0) AS DECIMAL(18,2)) AS recovered
FROM c
