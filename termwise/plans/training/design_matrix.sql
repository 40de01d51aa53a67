-- The labelled rows, standardized and one-hot encoded by the train split.
-- uses: labelled_rows, input_values
WITH encoding AS (
    SELECT feature, text AS category, avg(number) AS center,
        CASE WHEN min(number) < max(number) THEN stddev_pop(number) ELSE 1 END AS spread
    FROM input_values
    WHERE term_order <= 12 AND persisted_next_term IS NOT NULL
    GROUP BY feature, text
)
SELECT student_id, term_id, data_split, labelled_rows.persisted_next_term,
    list(coalesce((number - center) / spread, (text = category)::INT) ORDER BY input_no, category) AS encoded
FROM labelled_rows JOIN input_values USING (student_id, term_id) JOIN encoding USING (feature)
GROUP BY ALL
