SELECT *, CAST(year(local_disbursed_on) * 100 + month(local_disbursed_on) AS INTEGER) AS period,
       @_clean_id{debtor_raw} AS debtor_tax_id, @_clean_id{seller_raw} AS seller_tax_id
FROM (@_live_requests) WHERE disbursed_at IS NOT NULL
