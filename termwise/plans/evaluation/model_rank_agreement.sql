-- Rank and band agreement of every saved model with the serving model on the test split.
-- uses: all_model_scores, labelled_rows, serving_model
WITH ranked AS (
    SELECT student_id, term_id, model_version, risk_category,
        rank() OVER by_raw + count(*) OVER by_raw AS raw_rank,
        rank() OVER by_final + count(*) OVER by_final AS final_rank
    FROM all_model_scores JOIN labelled_rows USING (student_id, term_id)
    WHERE data_split = 'test'
    WINDOW by_raw AS (PARTITION BY model_version ORDER BY round(raw_probability, 12)),
        by_final AS (PARTITION BY model_version ORDER BY round(persistence_probability, 12))
), serving AS (
    SELECT * EXCLUDE (model_version) FROM ranked SEMI JOIN serving_model USING (model_version)
)
SELECT model_version, count(student_id) AS n_samples,
    nullif(corr(ranked.raw_rank, ranked.final_rank), 'NaN') AS calibration_correlation,
    nullif(corr(serving.final_rank, ranked.final_rank), 'NaN') AS serving_correlation,
    avg((ranked.risk_category = serving.risk_category)::INT) AS same_band_share
FROM model_versions LEFT JOIN ranked USING (model_version) LEFT JOIN serving USING (student_id, term_id)
GROUP BY model_version
