-- Use counts of each vocabulary id per role, including ids used but not defined.
WITH roles(role, voc) AS (VALUES ('level', 'archival_record_level'), ('date_type', 'date_type'),
                                 ('date_label', 'date_label'), ('extent_type', 'extent_extent_type'),
                                 ('portion', 'extent_portion')),
used AS (
    SELECT 'level' AS role, level_id AS id FROM archival_object WHERE level_id IS NOT NULL
    UNION ALL SELECT 'date_type', date_type_id FROM object_date WHERE date_type_id IS NOT NULL
    UNION ALL SELECT 'date_label', label_id FROM object_date WHERE label_id IS NOT NULL
    UNION ALL SELECT 'extent_type', extent_type_id FROM extent WHERE extent_type_id IS NOT NULL
    UNION ALL SELECT 'portion', portion_id FROM extent WHERE portion_id IS NOT NULL
),
counts AS (SELECT role, id, count(*) AS n FROM used GROUP BY role, id),
members AS (SELECT r.role, e.id FROM roles r JOIN enumeration_value e ON e.enumeration = r.voc),
keys AS (SELECT role, id FROM counts UNION SELECT role, id FROM members)
SELECT k.role, k.id, e.value, coalesce(e.enumeration = r.voc, false) AS in_vocabulary, coalesce(c.n, 0) AS n
FROM keys k
JOIN roles r ON r.role = k.role
LEFT JOIN enumeration_value e ON e.id = k.id
LEFT JOIN counts c ON c.role = k.role AND c.id = k.id
