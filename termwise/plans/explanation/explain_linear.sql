-- The serving logistic model's contributions on the test split.
-- uses: linear_terms, serving_model, labelled_rows
SELECT student_id, term_id, feature, contribution
FROM linear_terms SEMI JOIN serving_model USING (model_version) JOIN labelled_rows USING (student_id, term_id)
WHERE data_split = 'test'
