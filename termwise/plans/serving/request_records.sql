-- Each distinct request with the list of its records; null if the endpoint or the body is unusable.
SELECT * EXCLUDE (body, document),
    CASE WHEN endpoint = '/predict' AND json_type(document) = 'OBJECT' THEN [document]
        WHEN endpoint = '/batch_predict' AND json_type(document, '$.records') = 'ARRAY'
            THEN json_extract(document, '$.records[*]') END AS records
FROM (SELECT DISTINCT *, try_cast(nullif(body, '') AS JSON) AS document FROM score_requests)
