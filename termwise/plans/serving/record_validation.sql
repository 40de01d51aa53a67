-- Every submitted record with its bad fields.
-- uses: record_fields
SELECT request_id, record_no, record_id, len(bad_fields) = 0 AS is_valid, bad_fields
FROM (
    SELECT request_id, record_no, CASE WHEN record_id_type = 'VARCHAR' THEN record_id_text END AS record_id,
        list_sort(list_concat(
            coalesce(list(field) FILTER (NOT is_allowed), []),
            CASE WHEN record_id_type NOT IN ('VARCHAR', 'NULL') THEN ['record_id'] ELSE [] END
        )) AS bad_fields
    FROM record_fields
    GROUP BY request_id, record_no, record_id_type, record_id_text
)
