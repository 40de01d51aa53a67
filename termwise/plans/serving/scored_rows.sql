-- The labelled feature rows with the serving model's scores.
-- uses: labelled_rows, serving_scores
SELECT * FROM labelled_rows JOIN serving_scores USING (student_id, term_id)
