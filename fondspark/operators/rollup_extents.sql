-- Four extent lists per object of repository 12, in extent id order, NULLs skipped.
SELECT x.archival_object_id,
       string_agg(x.number, '; ' ORDER BY x.id) AS extent_numbers,
       string_agg(t.value, '; ' ORDER BY x.id) AS extent_types,
       string_agg(p.value, '; ' ORDER BY x.id) AS extent_portions,
       string_agg(x.container_summary, '; ' ORDER BY x.id) AS extent_summaries
FROM extent x
LEFT JOIN enumeration_value t ON t.id = x.extent_type_id
LEFT JOIN enumeration_value p ON p.id = x.portion_id
WHERE x.archival_object_id IN (SELECT id FROM archival_object WHERE repo_id = 12)
GROUP BY x.archival_object_id
