SELECT tax_id, name, department, updated_at FROM (
    SELECT trim(tax_id) AS tax_id, name, department, updated_at,
           row_number() OVER (PARTITION BY trim(tax_id) ORDER BY updated_at DESC, department DESC NULLS LAST, name DESC) AS rn
    FROM companies)
WHERE rn = 1
