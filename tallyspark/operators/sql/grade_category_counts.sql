-- Students per grade category (exactly 5, >= 4, >= 3, else).
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT category, count(*) AS count_students
FROM (SELECT CASE WHEN average_score = 5.00 THEN 'Отличник'
                  WHEN average_score >= 4 THEN 'Хорошист'
                  WHEN average_score >= 3 THEN 'Троечник'
                  ELSE 'Двоечник' END AS category, average_score
      FROM loaded)
GROUP BY category
ORDER BY min(average_score) DESC
