-- The newest thousand logged rows against the serving model's baseline.
-- uses: traffic_stability
SELECT feature, feature_type, psi, status, (row_number() OVER (ORDER BY severity DESC, feature))::INT AS report_rank,
    first(status) OVER (ORDER BY severity DESC, input_no) AS overall_status, n_reference_rows, n_current_rows
FROM (
    SELECT *, CASE status WHEN 'significant_shift' THEN 2 WHEN 'moderate_shift' THEN 1 ELSE 0 END AS severity
    FROM traffic_stability
    WHERE selection = 'newest'
)
