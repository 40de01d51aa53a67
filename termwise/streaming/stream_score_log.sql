-- The prediction log once every request has been read.
-- uses: score_and_log_requests
SELECT request_id, record_no, model_version, persistence_probability, risk_category,
    max(number) FILTER (field = 'term_gpa') AS term_gpa,
    max((text = 'full_time')::INT) FILTER (field = 'enrollment_intensity') AS enrollment_intensity_numeric,
    max(text) FILTER (field = 'program') AS program
FROM score_and_log_requests JOIN record_fields USING (request_id, record_no)
GROUP BY ALL
