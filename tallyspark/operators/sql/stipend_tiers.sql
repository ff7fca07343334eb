-- Stipend tier of every loaded student.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT id_student, name, surname, average_score,
       CASE WHEN average_score = 5.00 THEN 'Повышенная стипендия'
            WHEN average_score >= 4 THEN 'Обычная стипендия'
            WHEN average_score >= 3 THEN 'Только социальная стипендия'
            ELSE 'Нет стипендии' END AS stip
FROM loaded
