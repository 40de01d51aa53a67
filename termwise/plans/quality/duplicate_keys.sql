-- Groups of several lines with one student and one term or term number.
SELECT CASE WHEN grouping(term_id) = 0 THEN 'duplicate_enrollment_rows'
    ELSE 'duplicate_student_term_number' END AS check_name,
    student_id, term_id, term_number, count(*) AS n_rows, count(DISTINCT line_id) AS n_lines,
    max(line_id) AS last_line_id
FROM enrollments
GROUP BY GROUPING SETS ((student_id, term_id), (student_id, term_number))
HAVING n_rows > 1
