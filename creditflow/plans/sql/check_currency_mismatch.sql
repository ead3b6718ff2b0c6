SELECT r.code, d.deal_id, r.currency AS platform_currency, d.currency AS crm_currency
FROM requests r JOIN deals d ON d.auction_code = r.code
WHERE r.currency IS NOT NULL AND d.currency IS NOT NULL AND upper(trim(r.currency)) <> upper(trim(d.currency))
