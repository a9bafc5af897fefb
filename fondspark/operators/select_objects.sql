-- Objects of repository 12 collections whose identifier contains 'MS 343' and whose level contains 'file'.
SELECT ao.id, ao.repo_id, ao.root_record_id, r.identifier, lv.value AS level
FROM archival_object ao
JOIN resource r ON r.id = ao.root_record_id
JOIN enumeration_value lv ON lv.id = ao.level_id
WHERE r.repo_id = 12 AND contains(lower(r.identifier), lower('MS 343')) AND contains(lower(lv.value), 'file')
