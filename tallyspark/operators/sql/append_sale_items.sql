-- New sale lines under the new receipt ids.
WITH ev AS (SELECT DISTINCT * FROM cart_events),
adds AS (SELECT cart_id, line_no, id_product, quantity, ts,
                row_number() OVER (PARTITION BY cart_id, line_no ORDER BY ts, id_product, quantity NULLS LAST) AS rn
         FROM ev WHERE action = 'add'),
net AS (SELECT a.cart_id, a.line_no, a.id_product, a.quantity, a.ts FROM adds a
        WHERE a.rn = 1 AND NOT EXISTS (SELECT 1 FROM ev r WHERE r.action = 'remove'
                                       AND r.cart_id = a.cart_id AND r.line_no = a.line_no)),
parsed AS (SELECT n.*, CASE WHEN regexp_matches(regexp_replace(n.quantity, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
                                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                            THEN TRY_CAST(regexp_replace(n.quantity, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS q
           FROM net n),
checked AS (
    SELECT x.cart_id, x.line_no, x.id_product, x.ts,
           CASE WHEN isfinite(x.q) THEN x.q END AS quantity, p.name_product, p.price, p.stock,
           CASE WHEN p.id_product IS NULL THEN 'no_product'
                WHEN x.q IS NULL OR NOT isfinite(x.q) THEN 'bad_quantity'
                WHEN x.q <= 0 THEN 'non_positive'
                WHEN x.q > p.stock THEN 'over_stock'
                ELSE 'ok' END AS status
    FROM parsed x LEFT JOIN products p ON x.id_product = p.id_product),
carts AS (SELECT cart_id, max(ts) AS created_at, count(*) FILTER (WHERE status = 'ok') AS n_lines
          FROM checked GROUP BY cart_id HAVING count(*) FILTER (WHERE status = 'ok') > 0),
new_receipts AS (
    SELECT cart_id, (SELECT coalesce(max(id_check), 0) FROM receipts)
                    + row_number() OVER (ORDER BY created_at, cart_id) AS id_check,
           created_at, 1::BIGINT AS id_cashier
    FROM carts)
SELECT (SELECT coalesce(max(id_sale), 0) FROM sale_items)
       + row_number() OVER (ORDER BY r.id_check, c.line_no) AS id_sale,
       r.id_check, c.id_product, c.quantity
FROM checked c JOIN new_receipts r ON c.cart_id = r.cart_id
WHERE c.status = 'ok'
