-- Per product name lines of 2025-03-14 with the day's total on every row.
WITH items AS (SELECT DISTINCT id_sale, id_check, id_product, quantity FROM sale_items),
lines AS (
    SELECT i.id_sale, i.id_check, i.id_product, i.quantity, r.created_at, r.id_cashier,
           p.name_product, p.price, p.id_category, CAST(r.created_at AS DATE) AS day,
           p.price * i.quantity AS amount
    FROM items i JOIN receipts r ON i.id_check = r.id_check JOIN products p ON i.id_product = p.id_product)
, day_lines AS (SELECT * FROM lines WHERE day = DATE '2025-03-14')
SELECT name_product, sum(quantity) AS total_qty, sum(amount) AS total_sum,
       (SELECT sum(amount) FROM day_lines) AS day_total
FROM day_lines GROUP BY name_product
