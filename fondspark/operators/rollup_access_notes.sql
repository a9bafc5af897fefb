-- Access-note cells per object of repository 12: values in note id order joined by ','.
WITH nt AS (
    SELECT id, archival_object_id, hex(notes) AS hx, try(decode(notes)) AS txt
    FROM note WHERE archival_object_id IN (SELECT id FROM archival_object WHERE repo_id = 12)
),
nv AS (SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt), false) AS ok FROM nt
       WHERE regexp_matches(hx, '^(..)*' || hex('accessrestrict'))),
nf AS (
    SELECT id, archival_object_id,
           CASE WHEN ok AND json_type(txt, '$.subnotes[0].content') = 'VARCHAR'
                THEN json_extract_string(txt, '$.subnotes[0].content') END AS content,
           CASE WHEN ok AND json_type(txt, '$.rights_restriction.local_access_restriction_type') = 'ARRAY'
                THEN array_to_string(list_transform(
                        CAST(json_extract(txt, '$.rights_restriction.local_access_restriction_type') AS JSON[]),
                        lambda x: coalesce(CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END, CAST(x AS VARCHAR))), ', ')
           END AS types,
           CASE WHEN ok AND json_type(txt, '$.rights_restriction.begin') = 'VARCHAR'
                THEN json_extract_string(txt, '$.rights_restriction.begin') END AS rb,
           CASE WHEN ok AND json_type(txt, '$.rights_restriction.end') = 'VARCHAR'
                THEN json_extract_string(txt, '$.rights_restriction.end') END AS re
    FROM nv
)
SELECT archival_object_id,
       string_agg(content, ',' ORDER BY id) AS access_restrict,
       string_agg(types, ',' ORDER BY id) AS machine_actionable_restriction_type,
       string_agg(rb, ',' ORDER BY id) AS timebound_restriction_begin_date,
       string_agg(re, ',' ORDER BY id) AS timebound_restriction_end_date
FROM nf GROUP BY archival_object_id
