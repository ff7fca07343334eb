-- Sale ids present in more than one row.
SELECT id_sale, count(*) AS copies FROM sale_items GROUP BY id_sale HAVING count(*) >= 2
