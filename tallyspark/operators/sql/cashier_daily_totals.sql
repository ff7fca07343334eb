-- Receipts and takings per cashier and day.
WITH items AS (SELECT DISTINCT id_sale, id_check, id_product, quantity FROM sale_items),
lines AS (
    SELECT i.id_sale, i.id_check, i.id_product, i.quantity, r.created_at, r.id_cashier,
           p.name_product, p.price, p.id_category, CAST(r.created_at AS DATE) AS day,
           p.price * i.quantity AS amount
    FROM items i JOIN receipts r ON i.id_check = r.id_check JOIN products p ON i.id_product = p.id_product)
, counts AS (SELECT id_cashier, CAST(created_at AS DATE) AS day, count(*) AS receipts
             FROM receipts GROUP BY 1, 2),
takings AS (SELECT id_cashier, day, sum(amount) AS revenue FROM lines GROUP BY 1, 2)
SELECT c.id_cashier, c.day, c.receipts, coalesce(t.revenue, 0.0) AS revenue
FROM counts c LEFT JOIN takings t ON c.id_cashier = t.id_cashier AND c.day = t.day
