-- Full names held by two or more loaded students; null patronymics group together.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT surname, name, patronymic, count(*) AS count
FROM loaded
GROUP BY surname, name, patronymic
HAVING count(*) > 1
