-- Delivered lines, copies included, whose label disagrees with the next calendar term.
WITH dated AS (SELECT line_id, student_id, term_id, term_order, persisted_next_term
    FROM enrollments JOIN terms USING (term_id))
SELECT *, CASE persisted_next_term WHEN 1 THEN 'no_next_row' ELSE 'unexpected_next_row' END AS fault
FROM dated AS this
WHERE persisted_next_term = (
    NOT EXISTS (SELECT 1 FROM dated WHERE student_id = this.student_id AND term_order = this.term_order + 1)
)::INT
