-- The bins and categories of every saved model's drift baseline.
-- uses: model_inputs
WITH entries AS (
    SELECT model_version, feature, input_no, CASE WHEN is_numeric THEN 'numeric' ELSE 'categorical' END AS feature_type,
        (document ->> 'n_reference_rows')::BIGINT AS n_reference_rows, document -> feature_type -> feature AS entry
    FROM (
        SELECT model_version, regexp_replace(reference_json, '-?Infinity', 'null', 'g')::JSON AS document,
            unnest((SELECT list(feature) FROM model_inputs)) AS feature
        FROM model_versions
    ) JOIN model_inputs USING (feature)
)
SELECT * EXCLUDE (entry), (entry -> 'proportions' ->> bin_no)::DOUBLE AS expected_share,
    entry -> 'categories' ->> bin_no AS category,
    coalesce(entry -> 'bin_edges' ->> bin_no, '-Infinity')::DOUBLE AS bin_low,
    coalesce(entry -> 'bin_edges' ->> (bin_no + 1), 'Infinity')::DOUBLE AS bin_high
FROM (SELECT *, unnest(range(json_array_length(entry, 'proportions')::BIGINT))::INT AS bin_no FROM entries)
