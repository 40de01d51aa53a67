-- Each distinct invalid enrollment line.
-- uses: checked_enrollments
SELECT line_id, student_id, term_id, broken_columns, count(*) AS n_copies
FROM checked_enrollments
WHERE len(broken_columns) > 0
GROUP BY ALL
