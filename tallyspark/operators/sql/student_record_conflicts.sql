-- Filled cells of other sheet rows that differ from a student's loaded record.
WITH loaded AS (
  SELECT * FROM student WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL AND average_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) = 1
), cells AS (
  SELECT s.id_student, s.sheet_row, c.field, c.value, c.kept FROM student s JOIN loaded l USING (id_student), LATERAL (VALUES
    ('surname', s.surname, l.surname), ('name', s.name, l.name), ('patronymic', s.patronymic, l.patronymic),
    ('average_score', s.average_score::VARCHAR, l.average_score::VARCHAR), ('id_level', s.id_level::VARCHAR, l.id_level::VARCHAR),
    ('id_direction', s.id_direction::VARCHAR, l.id_direction::VARCHAR), ('id_type', s.id_type::VARCHAR, l.id_type::VARCHAR)
  ) c(field, value, kept)
)
SELECT id_student, field, count(DISTINCT value) AS other_values, max(sheet_row) AS last_row
FROM cells WHERE value IS NOT NULL AND value IS DISTINCT FROM kept GROUP BY id_student, field
