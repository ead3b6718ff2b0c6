WITH d AS (SELECT *, CAST(loaded_at - INTERVAL 5 HOUR AS DATE) AS day FROM ledger),
f AS (SELECT min(day) AS fd FROM d)
SELECT loan_id,
       CASE WHEN bool_or(day > fd) AND NOT bool_or(day = fd) THEN 'new'
            WHEN bool_or(day > fd) AND bool_or(day = fd AND NOT coalesce(lower(trim(status)) = 'paid', false)) THEN 'refreshed'
            ELSE 'frozen' END AS population
FROM d, f GROUP BY loan_id
