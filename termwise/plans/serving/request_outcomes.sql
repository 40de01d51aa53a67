-- Whether each distinct request is accepted.
-- uses: record_validation
SELECT request_id, endpoint,
    CASE WHEN endpoint NOT IN ('/predict', '/batch_predict') THEN 'unknown_endpoint'
        WHEN records IS NULL THEN 'malformed'
        WHEN len(records) NOT BETWEEN 1 AND 500 THEN 'bad_size'
        WHEN invalid > 0 THEN 'invalid_record' ELSE 'accepted' END AS status,
    len(records)::INT AS n_records, CASE WHEN records IS NOT NULL THEN coalesce(invalid, 0)::INT END AS n_invalid
FROM request_records
LEFT JOIN (SELECT request_id, count(*) AS invalid FROM record_validation WHERE NOT is_valid GROUP BY ALL)
    USING (request_id)
