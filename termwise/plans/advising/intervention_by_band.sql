-- Each possible scenario by the categories it targets.
-- uses: intervention_impact
SELECT scenario_id, risk_category, n_rows, rate AS observed_attrition_rate,
    n_rows * rate AS baseline_expected_non_persisters,
    n_rows * rate * (1 - participation_rate * relative_risk_reduction) AS scenario_expected_non_persisters
FROM outreach_scenarios
JOIN intervention_impact USING (scenario_id)
JOIN (SELECT risk_category, count(*) AS n_rows, avg(1 - persisted_next_term) AS rate FROM score_cohort GROUP BY ALL)
    ON list_contains(target_categories, risk_category)
WHERE status = 'ok'
