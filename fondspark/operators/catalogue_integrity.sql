-- Broken references and inconsistencies, one row per (check, table).
SELECT 'null_owner' AS "check", 'object_date' AS tbl, count(*) FILTER (WHERE archival_object_id IS NULL) AS n FROM object_date
UNION ALL SELECT 'null_owner', 'extent', count(*) FILTER (WHERE archival_object_id IS NULL) FROM extent
UNION ALL SELECT 'null_owner', 'note', count(*) FILTER (WHERE archival_object_id IS NULL) FROM note
UNION ALL SELECT 'null_owner', 'object_instance', count(*) FILTER (WHERE archival_object_id IS NULL) FROM object_instance
UNION ALL SELECT 'missing_owner', 'object_date', count(*) FROM object_date WHERE archival_object_id IS NOT NULL AND archival_object_id NOT IN (SELECT id FROM archival_object)
UNION ALL SELECT 'missing_owner', 'extent', count(*) FROM extent WHERE archival_object_id IS NOT NULL AND archival_object_id NOT IN (SELECT id FROM archival_object)
UNION ALL SELECT 'missing_owner', 'note', count(*) FROM note WHERE archival_object_id IS NOT NULL AND archival_object_id NOT IN (SELECT id FROM archival_object)
UNION ALL SELECT 'missing_owner', 'object_instance', count(*) FROM object_instance WHERE archival_object_id IS NOT NULL AND archival_object_id NOT IN (SELECT id FROM archival_object)
UNION ALL SELECT 'missing_parent', 'archival_object', count(*) FROM archival_object WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM archival_object)
UNION ALL SELECT 'foreign_parent', 'archival_object', count(*) FROM archival_object c JOIN archival_object p ON p.id = c.parent_id WHERE p.root_record_id IS DISTINCT FROM c.root_record_id
UNION ALL SELECT 'missing_resource', 'archival_object', count(*) FROM archival_object WHERE root_record_id IS NULL OR root_record_id NOT IN (SELECT id FROM resource)
UNION ALL SELECT 'repo_mismatch', 'archival_object', count(*) FROM archival_object a JOIN resource r ON r.id = a.root_record_id WHERE r.repo_id IS DISTINCT FROM a.repo_id
UNION ALL SELECT 'unknown_vocabulary', 'archival_object', count(*) FROM archival_object WHERE level_id IS NOT NULL AND level_id NOT IN (SELECT id FROM enumeration_value)
UNION ALL SELECT 'unknown_vocabulary', 'object_date', count(*) FROM object_date WHERE (date_type_id IS NOT NULL AND date_type_id NOT IN (SELECT id FROM enumeration_value)) OR (label_id IS NOT NULL AND label_id NOT IN (SELECT id FROM enumeration_value))
UNION ALL SELECT 'unknown_vocabulary', 'extent', count(*) FROM extent WHERE (extent_type_id IS NOT NULL AND extent_type_id NOT IN (SELECT id FROM enumeration_value)) OR (portion_id IS NOT NULL AND portion_id NOT IN (SELECT id FROM enumeration_value))
UNION ALL SELECT 'dangling_digital_object', 'object_instance', count(*) FROM object_instance WHERE digital_object_id IS NOT NULL AND digital_object_id NOT IN (SELECT id FROM digital_object)
