WITH live AS (SELECT * FROM requests WHERE status IN ('disbursed', 'finished')),
crm AS (SELECT auction_code, min(disbursed_on) AS crm_on FROM deals WHERE auction_code IS NOT NULL GROUP BY auction_code)
SELECT r.code, r.parent_code,
       coalesce(CAST(r.disbursed_at - INTERVAL 5 HOUR AS DATE), CAST(p.disbursed_at - INTERVAL 5 HOUR AS DATE),
                oc.crm_on, pc.crm_on,
                CAST(r.planned_disbursement_at - INTERVAL 5 HOUR AS DATE),
                CAST(p.planned_disbursement_at - INTERVAL 5 HOUR AS DATE)) AS disbursed_on,
       r.parent_code IS NOT NULL AS is_clone
FROM live r
LEFT JOIN requests p ON p.code = r.parent_code
LEFT JOIN crm oc ON oc.auction_code = r.code
LEFT JOIN crm pc ON pc.auction_code = r.parent_code
WHERE r.code NOT IN (SELECT parent_code FROM live WHERE parent_code IS NOT NULL)
