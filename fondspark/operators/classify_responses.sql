-- Logged write answers sorted into deadlock, stale, updated, created and error.
WITH r AS (
    SELECT source_file, row_no, attempt, any_value(uri) AS uri, any_value(received_at) AS received_at,
           any_value(body) AS body
    FROM write_response GROUP BY source_file, row_no, attempt
),
v AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM r)
SELECT source_file, row_no, attempt, uri, received_at,
       CASE WHEN NOT ok THEN 'error'
            WHEN json_type(body, '$.error.db_error') = 'ARRAY' AND json_type(body, '$.error.db_error[0]') = 'VARCHAR'
                 AND contains(json_extract_string(body, '$.error.db_error[0]'), 'Deadlock found') THEN 'deadlock'
            WHEN json_type(body, '$.error') = 'VARCHAR'
                 AND contains(json_extract_string(body, '$.error'), 'modified since you fetched it') THEN 'stale'
            WHEN json_type(body, '$.status') = 'VARCHAR' AND json_extract_string(body, '$.status') = 'Updated' THEN 'updated'
            WHEN json_type(body, '$.status') = 'VARCHAR' AND json_extract_string(body, '$.status') = 'Created' THEN 'created'
            ELSE 'error' END AS class
FROM v
