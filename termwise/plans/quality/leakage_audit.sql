-- Feature rows whose running values are not those of the calendar terms up to their own.
-- uses: feature_table
SELECT student_id, this.term_id, this.cumulative_gpa,
    avg(other.term_gpa) FILTER (other.term_order <= this.term_order) AS expected_gpa,
    this.cumulative_credits_attempted,
    (sum(other.credits_attempted) FILTER (other.term_order <= this.term_order))::BIGINT AS expected_credits_attempted,
    count(*) FILTER (other.term_order > this.term_order AND other.term_number < this.term_number) AS future_rows
FROM feature_table AS this JOIN loaded_enrollments AS other USING (student_id)
GROUP BY student_id, this.term_id, this.cumulative_gpa, this.cumulative_credits_attempted
HAVING this.cumulative_credits_attempted <> expected_credits_attempted OR abs(this.cumulative_gpa - expected_gpa) > 1e-6
