-- Five lowest stocks, ties by id.
SELECT id_product, name_product, stock FROM products ORDER BY stock, id_product LIMIT 5
