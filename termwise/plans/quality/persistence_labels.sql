-- The label that the calendar gives each loaded enrollment, beside the delivered one.
-- uses: loaded_enrollments
SELECT this.student_id, this.term_id, this.term_order,
    CASE WHEN this.is_graduating_term + this.censored_flag = 0
        THEN (following.line_id IS NOT NULL)::INT END AS derived_label,
    this.persisted_next_term AS delivered_label, derived_label IS NOT DISTINCT FROM delivered_label AS agrees
FROM loaded_enrollments AS this
LEFT JOIN loaded_enrollments AS following
    ON following.student_id = this.student_id AND following.term_order = this.term_order + 1
