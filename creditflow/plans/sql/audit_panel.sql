WITH s AS (SELECT code, min(period) AS panel_period FROM (@operation_status) WHERE channel <> 'repurchase' GROUP BY code),
r AS (SELECT code, CAST(strftime(disbursed_on, '%Y%m') AS INTEGER) AS register_period, financed_pen
      FROM (@disbursement_register) WHERE disbursed_on <= DATE '2025-12-31')
SELECT code, CASE WHEN register_period IS NULL THEN 'panel' WHEN panel_period IS NULL THEN 'register' ELSE 'both' END AS found_in,
       panel_period, register_period, coalesce(panel_period = register_period, false) AS same_month, financed_pen
FROM s FULL JOIN r USING (code)
