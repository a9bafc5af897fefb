-- Five date cells per object of repository 12: distinct values, NULL as '', sorted, joined by '; '.
SELECT dt.archival_object_id,
       string_agg(DISTINCT coalesce(dt.expression, ''), '; ' ORDER BY coalesce(dt.expression, '')) AS date_expression,
       string_agg(DISTINCT coalesce(dt."begin", ''), '; ' ORDER BY coalesce(dt."begin", '')) AS date_begin,
       string_agg(DISTINCT coalesce(dt."end", ''), '; ' ORDER BY coalesce(dt."end", '')) AS date_end,
       string_agg(DISTINCT coalesce(t.value, ''), '; ' ORDER BY coalesce(t.value, '')) AS date_type,
       string_agg(DISTINCT coalesce(l.value, ''), '; ' ORDER BY coalesce(l.value, '')) AS date_label
FROM object_date dt
LEFT JOIN enumeration_value t ON t.id = dt.date_type_id
LEFT JOIN enumeration_value l ON l.id = dt.label_id
WHERE dt.archival_object_id IN (SELECT id FROM archival_object WHERE repo_id = 12)
GROUP BY dt.archival_object_id
