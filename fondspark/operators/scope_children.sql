-- Dates, notes and extents owned by an object of repository 12.
WITH owners AS (SELECT id FROM archival_object WHERE repo_id = 12)
SELECT 'date' AS kind, id, archival_object_id FROM object_date WHERE archival_object_id IN (SELECT id FROM owners)
UNION ALL
SELECT 'note' AS kind, id, archival_object_id FROM note WHERE archival_object_id IN (SELECT id FROM owners)
UNION ALL
SELECT 'extent' AS kind, id, archival_object_id FROM extent WHERE archival_object_id IN (SELECT id FROM owners)
