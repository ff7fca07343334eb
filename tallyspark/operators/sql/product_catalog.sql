-- Every product with price and stock.
SELECT id_product, name_product, price, stock FROM products
