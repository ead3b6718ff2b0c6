SELECT *,
       CASE WHEN product = 'confirming' THEN company_tax_id ELSE third_party_tax_id END AS debtor_raw,
       CASE WHEN product = 'confirming' THEN third_party_tax_id ELSE company_tax_id END AS seller_raw,
       CAST(disbursed_at - INTERVAL 5 HOUR AS DATE) AS local_disbursed_on,
       coalesce(financing, financing_total) AS amount_financed
FROM requests WHERE status IN ('disbursed', 'finished')
