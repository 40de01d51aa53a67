-- The latest valid line of each student.
-- uses: checked_students
SELECT * EXCLUDE (broken_columns)
FROM checked_students
WHERE len(broken_columns) = 0
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY line_id DESC) = 1
