-- Employees pointing at their department number.
WITH d AS (SELECT row_number() OVER (ORDER BY first_emp) AS id_dept, title
           FROM (SELECT department AS title, min(id_emp) AS first_emp FROM staff
                 WHERE department IS NOT NULL GROUP BY department))
SELECT s.id_emp, s.full_name, s.position, d.id_dept AS dept_id
FROM staff s LEFT JOIN d ON s.department = d.title
