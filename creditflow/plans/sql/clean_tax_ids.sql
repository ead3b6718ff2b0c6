SELECT deal_id, @_clean_id{debtor_tax_id} AS debtor_tax_id, @_clean_id{seller_tax_id} AS seller_tax_id FROM deals
