-- The catalogue with new products, and its stock with all accepted deliveries.
WITH typed AS (
  SELECT *, regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS counts
  FROM warehouse_entries
), added AS (
  SELECT (SELECT max(id_product) FROM products) + row_number() OVER (ORDER BY row_no) AS id_product, name_product,
         trim(price)::DOUBLE AS price, trim(id_category)::BIGINT AS id_category, trim(quantity)::DOUBLE AS stock
  FROM typed
  WHERE action = 'new' AND name_product <> '' AND counts AND regexp_full_match(trim(id_category), '[+-]?[0-9]+')
    AND regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), catalogue AS (SELECT id_product, name_product, price, id_category, stock FROM products UNION ALL SELECT * FROM added),
moved AS (
  SELECT id_product, sum(trim(quantity)::DOUBLE::DECIMAL(27, 12)) AS quantity FROM typed
  WHERE action = 'delivery' AND counts GROUP BY id_product
)
SELECT c.id_product, c.name_product, c.price, c.id_category,
       coalesce((c.stock::DECIMAL(27, 12) + m.quantity)::DOUBLE, c.stock) AS stock
FROM catalogue c LEFT JOIN moved m ON m.id_product = c.id_product
