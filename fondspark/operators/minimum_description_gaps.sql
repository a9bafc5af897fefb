-- File-level objects lacking a title, a date or an extent.
WITH f AS (
    SELECT a.id, a.root_record_id, a.title FROM archival_object a
    JOIN enumeration_value e ON e.id = a.level_id WHERE e.value = 'file'
),
m AS (
    SELECT id, root_record_id,
           list_filter([CASE WHEN title IS NULL OR title = '' THEN 'title' END,
                        CASE WHEN id NOT IN (SELECT archival_object_id FROM object_date WHERE archival_object_id IS NOT NULL) THEN 'date' END,
                        CASE WHEN id NOT IN (SELECT archival_object_id FROM extent WHERE archival_object_id IS NOT NULL) THEN 'extent' END],
                       lambda x: x IS NOT NULL) AS missing
    FROM f
)
SELECT * FROM m WHERE len(missing) > 0
