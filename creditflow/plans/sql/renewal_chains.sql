WITH RECURSIVE step AS (SELECT l.loan_id, s.loan_id AS next FROM loans l JOIN loans s ON s.loan_id = coalesce(l.renewed_id, l.restructured_id)),
walk AS (SELECT loan_id, [loan_id] AS path FROM loans
         UNION ALL
         SELECT w.loan_id, list_append(w.path, s.next) FROM walk w JOIN step s ON s.loan_id = w.path[-1] WHERE NOT list_contains(w.path, s.next)),
whole AS (SELECT w.loan_id, w.path, s.next FROM walk w LEFT JOIN step s ON s.loan_id = w.path[-1]
          QUALIFY row_number() OVER (PARTITION BY w.loan_id ORDER BY len(w.path) DESC) = 1),
found AS (SELECT loan_id, CASE WHEN next IS NULL THEN path[-1] ELSE list_min(path[list_position(path, next):]) END AS final_id,
                 CASE WHEN next IS NULL THEN len(path) - 1 END AS rollovers FROM whole)
SELECT loan_id, final_id, rollovers::INTEGER AS rollovers, count(*) OVER f AS merged_loans, min(disbursed_on) OVER f AS first_disbursed_on
FROM found JOIN loans USING (loan_id) WINDOW f AS (PARTITION BY final_id)
