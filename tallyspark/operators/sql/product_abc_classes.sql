-- Products by revenue, classed by the share of positive revenue placed before them.
WITH lines AS (
  SELECT DISTINCT id_sale, id_check, id_product, quantity FROM sale_items
  WHERE id_check IN (SELECT id_check FROM receipts)
), revenues AS (
  SELECT p.id_product, coalesce(sum(p.price::DECIMAL(15, 6) * l.quantity::DECIMAL(15, 6)), 0) AS revenue
  FROM products p LEFT JOIN lines l ON l.id_product = p.id_product GROUP BY p.id_product
), placed AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, id_product) AS place FROM revenues
), shares AS (
  SELECT *, coalesce(sum(greatest(revenue, 0)) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE
            / nullif(sum(greatest(revenue, 0)) OVER (), 0)::DOUBLE AS share_before
  FROM placed
)
SELECT id_product, revenue::DOUBLE AS revenue, place, share_before,
       CASE WHEN revenue > 0 AND share_before < 0.8 THEN 'A' WHEN revenue > 0 AND share_before < 0.95 THEN 'B' ELSE 'C' END AS class
FROM shares
