-- Lines whose receipt or product is missing.
WITH items AS (SELECT DISTINCT id_sale, id_check, id_product FROM sale_items)
SELECT id_sale, id_check, id_product,
       CASE WHEN id_check NOT IN (SELECT id_check FROM receipts)
                 AND id_product NOT IN (SELECT id_product FROM products) THEN 'both'
            WHEN id_check NOT IN (SELECT id_check FROM receipts) THEN 'no_receipt'
            ELSE 'no_product' END AS reason
FROM items
WHERE id_check NOT IN (SELECT id_check FROM receipts) OR id_product NOT IN (SELECT id_product FROM products)
