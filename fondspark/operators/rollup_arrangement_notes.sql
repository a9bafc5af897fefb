-- Distinct first texts of notes whose raw bytes contain '"type":"arrangement"', per object of repository 12.
WITH nt AS (
    SELECT id, archival_object_id, hex(notes) AS hx, try(decode(notes)) AS txt
    FROM note WHERE archival_object_id IN (SELECT id FROM archival_object WHERE repo_id = 12)
),
nf AS (
    SELECT archival_object_id,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt, '$.subnotes[0].content') = 'VARCHAR'
                THEN json_extract_string(txt, '$.subnotes[0].content') END AS content
    FROM nt WHERE regexp_matches(hx, '^(..)*' || hex('"type":"arrangement"'))
)
SELECT archival_object_id, string_agg(DISTINCT content, '; ' ORDER BY content) AS arrangement
FROM nf GROUP BY archival_object_id
