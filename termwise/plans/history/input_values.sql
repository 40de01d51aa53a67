-- One row per feature row and model input, with a number or a text.
-- uses: feature_table, model_inputs
SELECT student_id, term_id, term_order, persisted_next_term, feature, input_no,
    CASE WHEN is_numeric THEN cell::DOUBLE END AS number, CASE WHEN NOT is_numeric THEN cell END AS text
FROM (
    UNPIVOT feature_table ON COLUMNS(* EXCLUDE (student_id, term_id, term_order, persisted_next_term))::VARCHAR
    INTO NAME feature VALUE cell
) JOIN model_inputs USING (feature)
