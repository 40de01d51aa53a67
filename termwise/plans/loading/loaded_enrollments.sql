-- The latest valid line of each student and term, with the term's place in the calendar.
-- uses: checked_enrollments
SELECT checked_enrollments.* EXCLUDE (broken_columns), term_order
FROM checked_enrollments JOIN terms USING (term_id)
WHERE len(broken_columns) = 0
QUALIFY row_number() OVER (PARTITION BY student_id, term_id ORDER BY line_id DESC) = 1
