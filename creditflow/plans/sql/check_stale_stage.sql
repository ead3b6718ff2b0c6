SELECT deal_id, stage, disbursed_on, CAST(date_diff('day', disbursed_on, DATE '2025-12-31') AS INTEGER) AS days_since
FROM deals
WHERE lower(trim(stage)) IN ('active', 'pending') AND disbursed_on IS NOT NULL
  AND disbursed_on < DATE '2025-12-31' - INTERVAL 14 DAY
