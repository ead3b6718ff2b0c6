-- Loan-month panel written as the plain product of loans, month-ends and
-- current ledger rows, filtered per cut.
WITH newest AS (
    SELECT l.* FROM ledger l
    JOIN (SELECT loan_id, max(loaded_at) AS mx FROM ledger GROUP BY loan_id) m
      ON l.loan_id = m.loan_id AND l.loaded_at = m.mx
),
cur AS (
    SELECT DISTINCT * FROM newest WHERE loan_id IN (SELECT loan_id FROM loans)
),
lo AS (
    SELECT loan_id, disbursed_on, finished_on,
           least(coalesce(finished_on, DATE '2025-12-31'), DATE '2025-12-31') AS stop
    FROM loans
),
cuts AS (
    SELECT lo.loan_id, lo.finished_on, CAST(last_day(t.m) AS DATE) AS cut
    FROM lo, unnest(generate_series(CAST(date_trunc('month', lo.disbursed_on) AS TIMESTAMP),
                                    CAST(date_trunc('month', lo.stop) AS TIMESTAMP),
                                    INTERVAL 1 MONTH)) AS t(m)
    WHERE date_trunc('month', lo.stop) >= date_trunc('month', lo.disbursed_on)
),
agg AS (
    SELECT c.loan_id, c.cut, c.finished_on,
           coalesce(sum(coalesce(l.capital_paid, 0)) FILTER (WHERE l.paid_on <= c.cut), 0) AS cap,
           coalesce(sum(coalesce(l.total_paid, 0)) FILTER (WHERE l.paid_on <= c.cut), 0) AS tot,
           max(l.scheduled_balance) AS max_sb,
           min(l.due_on) FILTER (WHERE l.paid_on IS NULL OR l.paid_on >= c.cut) AS next_due
    FROM cuts c LEFT JOIN cur l ON l.loan_id = c.loan_id
    GROUP BY c.loan_id, c.cut, c.finished_on
)
SELECT loan_id,
       CAST(year(cut) * 100 + month(cut) AS INTEGER) AS period,
       cut,
       CAST(cap AS DECIMAL(18,2)) AS capital_paid_cum,
       CAST(tot AS DECIMAL(18,2)) AS total_paid_cum,
       CAST(CASE WHEN date_trunc('month', finished_on) = date_trunc('month', cut) OR max_sb IS NULL THEN 0
                 ELSE greatest(max_sb - cap, 0) END AS DECIMAL(18,2)) AS balance,
       CAST(CASE WHEN date_trunc('month', finished_on) = date_trunc('month', cut) OR next_due IS NULL THEN 0
                 ELSE greatest(date_diff('day', next_due, cut), 0) END AS INTEGER) AS dpd
FROM agg
