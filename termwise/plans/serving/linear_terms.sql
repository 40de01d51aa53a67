-- Per feature row, logistic member and input: its part of the log-odds, and its contribution to an explanation.
-- uses: input_values
SELECT student_id, term_id, model_version, feature, input_no, sum(weight * encoded ORDER BY category) AS part,
    sum(weight * (encoded - background_mean) ORDER BY category) AS contribution
FROM (
    SELECT *, (coalesce(number, (text = category)::INT) - center) / spread AS encoded
    FROM input_values JOIN model_weights USING (feature)
)
GROUP BY ALL
