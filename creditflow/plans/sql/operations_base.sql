WITH live AS (SELECT * FROM requests WHERE status IN ('disbursed', 'finished')),
platform AS (
    SELECT code, 'platform' AS channel,
           trim(CASE WHEN product = 'confirming' THEN company_tax_id ELSE third_party_tax_id END) AS debtor_tax_id,
           trim(CASE WHEN product = 'confirming' THEN third_party_tax_id ELSE company_tax_id END) AS seller_tax_id,
           currency, coalesce(financing, financing_total) AS financed,
           CAST(disbursed_at - INTERVAL 5 HOUR AS DATE) AS disbursed_on, due_date, commission
    FROM live
    WHERE code NOT IN (SELECT parent_code FROM live WHERE parent_code IS NOT NULL)
),
crm_all AS (
    SELECT *, trim(auction_code) AS tcode,
           row_number() OVER (PARTITION BY trim(auction_code) ORDER BY deal_id) AS rn
    FROM deals
    WHERE length(trim(deal_name)) > 10 AND trim(auction_code) IS NOT NULL
      AND lower(trim(stage)) IN ('disbursed', 'closed')
      AND trim(auction_code) NOT IN (SELECT code FROM requests)
),
crm AS (
    SELECT tcode AS code, 'crm' AS channel, trim(debtor_tax_id) AS debtor_tax_id,
           trim(seller_tax_id) AS seller_tax_id, currency, financed, disbursed_on, due_date, commission
    FROM crm_all WHERE rn = 1
),
u AS (SELECT * FROM platform UNION ALL SELECT * FROM crm)
SELECT *, CAST(round(commission / 1.18, 2) AS DECIMAL(18,2)) AS commission_net FROM u
