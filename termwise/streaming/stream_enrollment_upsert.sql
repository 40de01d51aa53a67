-- The stored enrollments once every line has been read.
-- uses: loaded_enrollments
SELECT student_id, term_id, line_id, term_gpa, credits_completed, persisted_next_term FROM loaded_enrollments
