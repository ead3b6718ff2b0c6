SELECT c.code, c.parent_code, coalesce(c.financing, c.financing_total) AS amount,
       coalesce(p.financing, p.financing_total) AS parent_amount
FROM requests c JOIN requests p ON p.code = c.parent_code
WHERE abs(coalesce(c.financing, c.financing_total) - coalesce(p.financing, p.financing_total)) <= 10
