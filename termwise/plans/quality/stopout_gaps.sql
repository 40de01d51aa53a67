-- Returns after skipped terms.
-- uses: loaded_enrollments
SELECT *, previous_label IS NOT DISTINCT FROM 0 AS label_ok
FROM (
    SELECT student_id, term_id, lag(term_id) OVER history AS previous_term_id,
        term_order - lag(term_order) OVER history AS gap, lag(persisted_next_term) OVER history AS previous_label
    FROM loaded_enrollments
    WINDOW history AS (PARTITION BY student_id ORDER BY term_number, term_order)
)
WHERE gap > 1
