SELECT CAST(year(CAST(r.disbursed_at - INTERVAL 5 HOUR AS DATE)) * 100 + month(CAST(r.disbursed_at - INTERVAL 5 HOUR AS DATE)) AS INTEGER) AS period,
       r.product, count(*) AS pairs,
       CAST(sum(coalesce(r.financing, r.financing_total)) AS DECIMAL(18,2)) AS platform_financed,
       CAST(sum(d.financed) AS DECIMAL(18,2)) AS crm_financed,
       CAST(sum(coalesce(r.financing, r.financing_total)) - sum(d.financed) AS DECIMAL(18,2)) AS difference
FROM requests r JOIN deals d ON d.auction_code = r.code
WHERE r.status IN ('disbursed', 'finished') AND d.pipeline <> 'compra_interna'
GROUP BY 1, 2
