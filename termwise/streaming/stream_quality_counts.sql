-- Lines that fail each row check, per month of arrival.
-- uses: row_check_failures
SELECT date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS received_month, check_name, count(*) AS n_rows,
    count(*) FILTER (fails) AS failing_rows, NOT bool_or(fails) AS passed
FROM row_check_failures
GROUP BY ALL
