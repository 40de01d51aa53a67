-- The thousand logged predictions with the highest ids.
-- uses: log_payload_expand
SELECT id, (row_number() OVER (ORDER BY id DESC))::INT AS recency_rank, logged_at_utc, model_version,
    persistence_probability, risk_category, term_gpa, program, count(*) OVER () AS n_logged
FROM prediction_log JOIN log_payload_expand USING (id, model_version)
QUALIFY recency_rank <= 1000
