-- Products, stock and stock value per category.
SELECT id_category, count(*) AS products, sum(stock) AS stock, sum(price * stock) AS stock_value
FROM products GROUP BY id_category
