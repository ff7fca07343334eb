-- The first valid row per sheet and key; w: whole numbers, d: decimals, t: text.
WITH kinds(sheet, kinds) AS (VALUES ('categories', 'wt'), ('jobs_titles', 'wt'), ('employees', 'wttw'), ('products', 'wtdwd'),
                                    ('receipts', 'wtw'), ('sale_items', 'wwwd')),
cells AS (
  SELECT s.row_no, s.sheet, k.kinds, i, kinds[i] AS kind, s.cells[i] AS cell
  FROM shop_workbook s JOIN kinds k ON k.sheet = s.sheet, range(1, 6) r(i) WHERE i <= length(k.kinds)
), valid AS (
  SELECT sheet, row_no, max(CASE WHEN i = 1 THEN try_cast(trim(cell) AS BIGINT) END) AS id
  FROM cells GROUP BY sheet, row_no
  HAVING bool_and(coalesce(CASE kind
    WHEN 'w' THEN regexp_full_match(trim(cell), '[+-]?[0-9]+') AND try_cast(trim(cell) AS BIGINT) IS NOT NULL
    WHEN 'd' THEN regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    ELSE cell <> '' END, false))
)
SELECT sheet AS table_name, id, min(row_no) AS row_no FROM valid GROUP BY sheet, id
