SELECT deal_id, debtor_tax_id, seller_tax_id,
       CASE WHEN coalesce(lower(debtor_tax_id) LIKE '%.com%', false) AND coalesce(lower(seller_tax_id) LIKE '%.com%', false) THEN 'both'
            WHEN coalesce(lower(debtor_tax_id) LIKE '%.com%', false) THEN 'debtor' ELSE 'seller' END AS field
FROM deals
WHERE lower(debtor_tax_id) LIKE '%.com%' OR lower(seller_tax_id) LIKE '%.com%'
