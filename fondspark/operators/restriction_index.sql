-- One row per restriction type listed on an access note, with its time bounds.
WITH nt AS (SELECT id, archival_object_id, try(decode(notes)) AS txt FROM note),
acc AS (
    SELECT * FROM nt
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt, '$.type') = 'VARCHAR'
      AND json_extract_string(txt, '$.type') = 'accessrestrict'
      AND json_type(txt, '$.rights_restriction.local_access_restriction_type') = 'ARRAY'
),
items AS (
    SELECT id, archival_object_id, txt,
           unnest(CAST(json_extract(txt, '$.rights_restriction.local_access_restriction_type') AS JSON[])) AS item,
           generate_subscripts(CAST(json_extract(txt, '$.rights_restriction.local_access_restriction_type') AS JSON[]), 1) - 1 AS pos
    FROM acc
)
SELECT i.id AS note_id, CAST(i.pos AS INTEGER) AS pos, i.archival_object_id, a.repo_id,
       CASE WHEN json_type(i.item) = 'NULL' THEN NULL
            WHEN json_type(i.item) = 'VARCHAR' THEN json_extract_string(i.item, '$')
            ELSE CAST(i.item AS VARCHAR) END AS restriction_type,
       CASE WHEN json_type(i.txt, '$.rights_restriction.begin') = 'VARCHAR' THEN json_extract_string(i.txt, '$.rights_restriction.begin') END AS "begin",
       CASE WHEN json_type(i.txt, '$.rights_restriction.end') = 'VARCHAR' THEN json_extract_string(i.txt, '$.rights_restriction.end') END AS "end"
FROM items i LEFT JOIN archival_object a ON a.id = i.archival_object_id
