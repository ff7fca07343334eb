-- Student sheet rows with a filled id, unchanged.
SELECT * FROM student WHERE id_student IS NOT NULL
