WITH c AS (
    SELECT 'check_currency_mismatch' AS "check", (SELECT count(*) FROM (@check_currency_mismatch)) AS violations
    UNION ALL SELECT 'check_malformed_ids', (SELECT count(*) FROM (@check_malformed_ids))
    UNION ALL SELECT 'check_month_mismatch', (SELECT count(*) FROM (@check_month_mismatch))
    UNION ALL SELECT 'check_stale_stage', (SELECT count(*) FROM (@check_stale_stage))
    UNION ALL SELECT 'check_missing_inheritance', (SELECT count(*) FROM (@check_missing_inheritance))
    UNION ALL SELECT 'check_clone_amounts', (SELECT count(*) FROM (@check_clone_amounts))
    UNION ALL SELECT 'check_required_dates', (SELECT count(*) FROM (@check_required_dates))
    UNION ALL SELECT 'check_duplicate_payments', (SELECT count(*) FROM (@check_duplicate_payments))
    UNION ALL SELECT 'check_orphan_ledger', (SELECT count(*) FROM (@check_orphan_ledger))
    UNION ALL SELECT 'check_finish_dates', (SELECT count(*) FROM (@check_finish_dates))
)
SELECT "check", CASE WHEN "check" IN ('check_required_dates', 'check_orphan_ledger') THEN 'error' ELSE 'warning' END AS severity,
       violations, violations = 0 AS passed
FROM c
