-- Top five applied-mathematics full-time students by score, then id.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY average_score DESC, id_student) AS INTEGER) AS place,
       id_student, surname, name, patronymic, average_score, name_direction, name_type
FROM (SELECT s.*, d.name_direction, t.name_type
      FROM loaded s
      JOIN direction d ON s.id_direction = d.id_direction
      JOIN types_of_training t ON s.id_type = t.id_type
      WHERE d.name_direction = 'прикладная математика' AND t.name_type = 'очное'
      ORDER BY average_score DESC, id_student
      LIMIT 5)
