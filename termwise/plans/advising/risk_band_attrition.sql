-- Observed attrition per risk category.
-- uses: score_cohort
SELECT risk_category, band_no, nullif(count(student_id), 0) AS n_rows, 1 - avg(persisted_next_term) AS attrition_rate,
    avg(risk_probability) AS mean_risk
FROM (VALUES ('low', 1), ('medium', 2), ('high', 3)) AS bands(risk_category, band_no)
LEFT JOIN score_cohort USING (risk_category)
GROUP BY ALL
