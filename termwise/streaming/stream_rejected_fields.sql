-- Invalid fields per day and caller.
-- uses: record_validation
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS request_date, caller, field_name, count(*) AS n_records,
    count(DISTINCT request_id) AS n_requests
FROM (SELECT request_id, unnest(bad_fields) AS field_name FROM record_validation) JOIN request_records
    USING (request_id)
GROUP BY ALL
