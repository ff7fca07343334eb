-- Net cart lines after removals.
WITH ev AS (SELECT DISTINCT * FROM cart_events),
adds AS (SELECT cart_id, line_no, id_product, quantity, ts,
                row_number() OVER (PARTITION BY cart_id, line_no ORDER BY ts, id_product, quantity NULLS LAST) AS rn
         FROM ev WHERE action = 'add'),
net AS (SELECT a.cart_id, a.line_no, a.id_product, a.quantity, a.ts FROM adds a
        WHERE a.rn = 1 AND NOT EXISTS (SELECT 1 FROM ev r WHERE r.action = 'remove'
                                       AND r.cart_id = a.cart_id AND r.line_no = a.line_no))
SELECT cart_id, line_no, id_product, quantity, ts FROM net
