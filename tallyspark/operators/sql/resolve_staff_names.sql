-- Smallest id and namesake count per full name.
SELECT full_name, min(id_emp) AS id_emp, count(*) AS namesakes FROM staff
WHERE full_name IS NOT NULL GROUP BY full_name
