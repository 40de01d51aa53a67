-- What each outreach scenario would achieve.
-- uses: score_cohort
WITH bands AS (
    SELECT risk_category, count(*) FILTER (persisted_next_term = 0) AS leavers FROM score_cohort GROUP BY ALL
), judged AS (
    SELECT *,
        CASE WHEN isnan(participation_rate) OR (participation_rate BETWEEN 0 AND 1) IS NOT TRUE
                THEN 'bad_participation_rate'
            WHEN isnan(relative_risk_reduction) OR (relative_risk_reduction BETWEEN 0 AND 1) IS NOT TRUE
                THEN 'bad_risk_reduction'
            WHEN EXISTS (
                SELECT 1 FROM unnest(target_categories) AS listed(risk_category) ANTI JOIN bands USING (risk_category)
            ) THEN 'unknown_category'
            ELSE 'ok' END AS status,
        (SELECT coalesce(sum(leavers), 0)::DOUBLE
            FROM bands WHERE list_contains(target_categories, risk_category)) AS leavers
    FROM outreach_scenarios
)
SELECT scenario_id, status, CASE WHEN status = 'ok' THEN leavers END AS baseline_expected_non_persisters,
    baseline_expected_non_persisters * (1 - participation_rate * relative_risk_reduction)
        AS scenario_expected_non_persisters,
    baseline_expected_non_persisters * participation_rate * relative_risk_reduction AS additional_students_retained
FROM judged
