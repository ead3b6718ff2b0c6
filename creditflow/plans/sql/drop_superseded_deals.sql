SELECT deal_id, auction_code, stage FROM deals d
WHERE auction_code IS NULL
   OR auction_code NOT IN (SELECT auction_code FROM deals WHERE lower(trim(stage)) = 'closed' AND auction_code IS NOT NULL)
   OR lower(trim(stage)) = 'closed'
