-- What became of the lines of each delivered table.
-- uses: loaded_enrollments
SELECT table_name, rows_read, rows_invalid, rows_read - rows_invalid - rows_loaded AS rows_superseded, rows_loaded
FROM (
    SELECT 'terms' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_invalid, count(*) AS rows_loaded FROM terms
    UNION ALL
    SELECT 'students', count(*), count(*) FILTER (len(broken_columns) > 0), (SELECT count(*) FROM loaded_students)
    FROM checked_students
    UNION ALL
    SELECT 'enrollments', count(*), count(*) FILTER (len(broken_columns) > 0), (SELECT count(*) FROM loaded_enrollments)
    FROM checked_enrollments
)
