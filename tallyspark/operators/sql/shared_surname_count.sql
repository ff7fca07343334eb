-- Loaded students whose surname is held by at least two loaded students.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT count(*) AS students_with_duplicates
FROM loaded
WHERE surname IN (SELECT surname FROM loaded GROUP BY surname HAVING count(*) > 1)
