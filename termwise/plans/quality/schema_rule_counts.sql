-- Broken rules per table and column. The kind of rule follows from the column and its value.
-- uses: checked_enrollments
WITH faults AS (
    SELECT 'students' AS table_name, unnest(broken_columns) AS column_name, to_json(line) AS content
    FROM checked_students AS line
    UNION ALL
    SELECT 'enrollments', unnest(broken_columns), to_json(line)
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(term_gpa) THEN 'a number' END AS term_gpa)
        FROM checked_enrollments) AS line
)
SELECT * FROM (
    SELECT table_name, column_name,
        CASE WHEN (content ->> column_name) IS NULL THEN 'not_null'
            WHEN column_name IN ('student_id', 'term_id', 'entry_term_id') THEN 'reference'
            ELSE 'domain' END AS rule_name,
        count(*) AS failing_rows
    FROM faults
    GROUP BY ALL
    UNION ALL
    SELECT 'students', 'student_id', 'primary_key', count(student_id) - count(DISTINCT student_id) FROM students
    UNION ALL
    SELECT 'enrollments', 'student_id', 'primary_key', count(*) - count(DISTINCT (student_id, term_id))
    FROM enrollments
    WHERE student_id IS NOT NULL AND term_id IS NOT NULL
)
WHERE failing_rows > 0
