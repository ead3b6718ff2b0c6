WITH live AS (SELECT request_id, currency FROM requests WHERE status IN ('disbursed', 'finished')),
b AS (SELECT trim(investor) AS investor, currency, count(DISTINCT request_id) AS operations, sum(amount) AS invested
      FROM bids JOIN live USING (request_id) WHERE lower(trim(status)) = 'won' GROUP BY 1, 2),
p AS (SELECT trim(investor) AS investor, live.currency, sum(capital) AS repaid, sum(success_fee) AS success_fee,
             sum(withheld_tax) AS withheld_tax
      FROM investor_payouts JOIN live USING (request_id) GROUP BY 1, 2)
SELECT investor, currency, coalesce(operations, 0) AS operations, coalesce(invested, 0) AS invested,
       coalesce(repaid, 0) AS repaid, coalesce(invested, 0) - coalesce(repaid, 0) AS outstanding,
       coalesce(success_fee, 0) AS success_fee, coalesce(withheld_tax, 0) AS withheld_tax
FROM b FULL JOIN p USING (investor, currency)
