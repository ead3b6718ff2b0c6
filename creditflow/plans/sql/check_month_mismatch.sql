WITH p AS (
    SELECT r.code, d.deal_id, CAST(r.disbursed_at - INTERVAL 5 HOUR AS DATE) AS pd, d.disbursed_on AS cd
    FROM requests r JOIN deals d ON d.auction_code = r.code
)
SELECT code, deal_id, CAST(year(pd) * 100 + month(pd) AS INTEGER) AS platform_month,
       CAST(year(cd) * 100 + month(cd) AS INTEGER) AS crm_month
FROM p
WHERE pd >= DATE '2019-01-01' AND cd >= DATE '2019-01-01'
  AND year(pd) * 100 + month(pd) <> year(cd) * 100 + month(cd)
