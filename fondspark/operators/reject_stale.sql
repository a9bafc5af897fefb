-- Update rows whose record has a version newer than the one read at 2024-07-01 00:00:00 UTC.
WITH v AS (
    SELECT uri,
           max(CASE WHEN system_mtime <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN lock_version END) AS read_version,
           max(lock_version) AS current_version
    FROM record_json GROUP BY uri
)
SELECT e.source_file, e.row_no, e.archival_object_uri AS uri, v.read_version, v.current_version,
       v.read_version <> v.current_version AS stale
FROM edit_row e JOIN v ON v.uri = e.archival_object_uri
WHERE NOT contains(e.source_file, 'create') AND contains(e.source_file, 'update') AND v.read_version IS NOT NULL
