-- Per collection: objects, file-level objects and how many carry each kind of description.
WITH nt AS (SELECT archival_object_id, try(decode(notes)) AS txt FROM note),
typed AS (
    SELECT archival_object_id,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt, '$.type') = 'VARCHAR'
                THEN json_extract_string(txt, '$.type') END AS t
    FROM nt
),
o AS (
    SELECT a.id, a.root_record_id, coalesce(e.value = 'file', false) AS is_file,
           a.id IN (SELECT archival_object_id FROM object_date WHERE archival_object_id IS NOT NULL) AS has_date,
           a.id IN (SELECT archival_object_id FROM extent WHERE archival_object_id IS NOT NULL) AS has_extent,
           a.id IN (SELECT archival_object_id FROM typed WHERE t = 'scopecontent' AND archival_object_id IS NOT NULL) AS has_scope,
           a.id IN (SELECT archival_object_id FROM typed WHERE t = 'accessrestrict' AND archival_object_id IS NOT NULL) AS has_access,
           a.id IN (SELECT archival_object_id FROM object_instance WHERE digital_object_id IS NOT NULL AND archival_object_id IS NOT NULL) AS has_do
    FROM archival_object a LEFT JOIN enumeration_value e ON e.id = a.level_id
)
SELECT r.id AS resource_id, r.repo_id, r.identifier, count(*) AS n_objects,
       count(*) FILTER (WHERE is_file) AS n_file,
       count(*) FILTER (WHERE is_file AND has_date) AS with_date,
       count(*) FILTER (WHERE is_file AND has_extent) AS with_extent,
       count(*) FILTER (WHERE is_file AND has_scope) AS with_scope,
       count(*) FILTER (WHERE is_file AND has_access) AS with_access,
       count(*) FILTER (WHERE is_file AND has_do) AS with_do
FROM o JOIN resource r ON r.id = o.root_record_id
GROUP BY r.id, r.repo_id, r.identifier
