-- Dates and extents with vocabulary ids replaced by labels.
SELECT 'date' AS kind, d.id, d.archival_object_id, t.value AS first, l.value AS second
FROM object_date d
LEFT JOIN enumeration_value t ON t.id = d.date_type_id
LEFT JOIN enumeration_value l ON l.id = d.label_id
UNION ALL
SELECT 'extent' AS kind, x.id, x.archival_object_id, t.value AS first, p.value AS second
FROM extent x
LEFT JOIN enumeration_value t ON t.id = x.extent_type_id
LEFT JOIN enumeration_value p ON p.id = x.portion_id
