-- Per day: receipts with lines, mean lines and mean total per receipt.
WITH items AS (SELECT DISTINCT id_sale, id_check, id_product, quantity FROM sale_items),
lines AS (
    SELECT i.id_sale, i.id_check, i.id_product, i.quantity, r.created_at, r.id_cashier,
           p.name_product, p.price, p.id_category, CAST(r.created_at AS DATE) AS day,
           p.price * i.quantity AS amount
    FROM items i JOIN receipts r ON i.id_check = r.id_check JOIN products p ON i.id_product = p.id_product)
, per_receipt AS (SELECT id_check, day, count(*) AS n, sum(amount) AS total FROM lines GROUP BY 1, 2)
SELECT day, count(*) AS receipts, avg(n) AS avg_lines, avg(total) AS avg_total
FROM per_receipt GROUP BY day
