WITH b AS (
    SELECT r.code, r.request_id, coalesce(r.financing, r.financing_total) AS fin,
           CASE WHEN starts_with(b.investor, 'FONDO-') THEN 'fund' WHEN b.investor = 'PROPIO' THEN 'own' ELSE 'crowd' END AS cls,
           b.amount
    FROM bids b JOIN requests r ON r.request_id = b.request_id
    WHERE lower(trim(b.status)) = 'won'
),
g AS (
    SELECT code, fin,
           CAST(coalesce(sum(amount) FILTER (WHERE cls = 'crowd'), 0) AS DECIMAL(18,2)) AS crowd,
           CAST(coalesce(sum(amount) FILTER (WHERE cls = 'fund'), 0) AS DECIMAL(18,2)) AS fund,
           CAST(coalesce(sum(amount) FILTER (WHERE cls = 'own'), 0) AS DECIMAL(18,2)) AS own
    FROM b GROUP BY request_id, code, fin
),
t AS (SELECT *, CAST(crowd + fund + own AS DECIMAL(18,2)) AS total FROM g)
SELECT code, crowd, fund, own, total,
       CASE WHEN total <> 0 AND crowd = total THEN 'FULL crowd'
            WHEN total <> 0 AND fund = total THEN 'FULL fund'
            WHEN total <> 0 AND own = total THEN 'FULL own'
            ELSE concat_ws(' / ',
                 CASE WHEN crowd <> 0 THEN 'crowd ' || CAST(CAST(round(crowd * 100.0 / total) AS INTEGER) AS VARCHAR) || '%' END,
                 CASE WHEN fund <> 0 THEN 'fund ' || CAST(CAST(round(fund * 100.0 / total) AS INTEGER) AS VARCHAR) || '%' END,
                 CASE WHEN own <> 0 THEN 'own ' || CAST(CAST(round(own * 100.0 / total) AS INTEGER) AS VARCHAR) || '%' END) END AS label,
       abs(total - fin) < 1 AS matches
FROM t
