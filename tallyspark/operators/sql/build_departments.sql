-- Department titles numbered by first appearance.
SELECT row_number() OVER (ORDER BY first_emp) AS id_dept, title
FROM (SELECT department AS title, min(id_emp) AS first_emp FROM staff WHERE department IS NOT NULL GROUP BY department)
