WITH items AS (
    SELECT auction_code, trim(unnest(string_split(invoice_list, ','))) AS item
    FROM deals WHERE auction_code IS NOT NULL
),
codes AS (SELECT DISTINCT auction_code FROM deals WHERE auction_code IS NOT NULL),
d AS (SELECT DISTINCT auction_code, item FROM items WHERE item <> '')
SELECT c.auction_code AS code,
       coalesce(string_agg(d.item, ', ' ORDER BY d.item COLLATE "C"), '') AS invoices,
       CAST(count(d.item) AS INTEGER) AS count
FROM codes c LEFT JOIN d ON d.auction_code = c.auction_code
GROUP BY c.auction_code
