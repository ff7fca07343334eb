-- Products that appear in no sale line.
SELECT id_product, name_product, stock FROM products
WHERE id_product NOT IN (SELECT id_product FROM sale_items)
