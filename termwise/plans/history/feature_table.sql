-- The features of each loaded enrollment, from the list of the student's rows up to it.
-- uses: loaded_enrollments
WITH histories AS (
    SELECT student_id, this.term_id,
        list(other ORDER BY other.term_number DESC, other.term_order DESC)
            FILTER ((other.term_number, other.term_order) <= (this.term_number, this.term_order)) AS past,
        max((other.term_order = this.term_order - 1)::INT) AS prior_term_enrolled_flag
    FROM loaded_enrollments AS this JOIN loaded_enrollments AS other USING (student_id)
    GROUP BY student_id, this.term_id
)
SELECT student_id, term_id, term_order, term_number, program, entry_type, age_band, gender, first_gen_flag,
    distance_from_campus_band, enrollment_intensity,
    (enrollment_intensity = 'full_time')::INT AS enrollment_intensity_numeric,
    credits_attempted, credits_completed,
    round(coalesce(credits_completed / nullif(credits_attempted, 0), 0), 9) AS credit_completion_rate,
    list_sum([t.credits_attempted FOR t IN past])::BIGINT AS cumulative_credits_attempted,
    list_sum([t.credits_completed FOR t IN past])::BIGINT AS cumulative_credits_completed,
    round(coalesce(cumulative_credits_completed / nullif(cumulative_credits_attempted, 0), 0), 9)
        AS cumulative_credit_completion_rate,
    term_gpa,
    round(list_avg([t.term_gpa FOR t IN past]), 9) AS cumulative_gpa,
    round(coalesce(term_gpa - past[2].term_gpa, 0), 9) AS gpa_change,
    round(coalesce(term_gpa - list_avg([t.term_gpa FOR t IN past[2:4]]), 0), 9) AS academic_momentum,
    courses_withdrawn, list_sum([t.courses_withdrawn FOR t IN past])::BIGINT AS cumulative_withdrawals,
    courses_repeated, list_sum([t.courses_repeated FOR t IN past])::BIGINT AS cumulative_repeats,
    advising_contact_flag, financial_aid_flag, prior_term_enrolled_flag, is_graduating_term, censored_flag,
    persisted_next_term
FROM loaded_enrollments JOIN histories USING (student_id, term_id) JOIN loaded_students USING (student_id)
