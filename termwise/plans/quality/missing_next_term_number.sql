-- Rows labelled 1 whose student lacks the next term number.
-- uses: loaded_enrollments
SELECT student_id, this.term_id, this.term_number,
    min(other.term_number) FILTER (other.term_number > this.term_number) AS next_term_number,
    bool_or(other.term_order = this.term_order + 1) AS enrolled_next_term
FROM loaded_enrollments AS this JOIN loaded_enrollments AS other USING (student_id)
WHERE this.persisted_next_term = 1
GROUP BY student_id, this.term_id, this.term_number
HAVING NOT bool_or(other.term_number - 1 = this.term_number)
