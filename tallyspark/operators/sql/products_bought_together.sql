-- Pairs of products together on at least ten receipts, with their lift.
WITH baskets AS (
  SELECT DISTINCT id_check, id_product FROM sale_items
  WHERE quantity > 0 AND NOT isnan(quantity)
    AND id_check IN (SELECT id_check FROM receipts) AND id_product IN (SELECT id_product FROM products)
), counts AS (SELECT id_product, count(*) AS n FROM baskets GROUP BY id_product)
SELECT a.id_product AS product_a, b.id_product AS product_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT id_check) FROM baskets)::DOUBLE / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM baskets a JOIN baskets b ON a.id_check = b.id_check AND a.id_product < b.id_product
JOIN counts ca ON ca.id_product = a.id_product JOIN counts cb ON cb.id_product = b.id_product
GROUP BY a.id_product, b.id_product HAVING count(*) >= 10
