-- Each distinct line with each row check that it fails.
-- uses: row_check_failures
SELECT DISTINCT line_id, check_name, student_id, term_id FROM row_check_failures WHERE fails
