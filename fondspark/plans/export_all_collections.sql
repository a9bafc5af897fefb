-- Edit sheets for every collection of repository 12 at level 'file' in one pass,
-- each collection's rows numbered from 0 in sibling order; stated in DuckDB over
-- the catalogue tables registered as views.
WITH sel AS (
    SELECT ao.*, r.identifier AS collection
    FROM archival_object ao
    JOIN resource r ON r.id = ao.root_record_id
    JOIN enumeration_value lv ON lv.id = ao.level_id
    WHERE r.repo_id = 12
      AND contains(lower(lv.value), 'file')
),
owners AS (SELECT id FROM sel WHERE repo_id = 12),
d AS (
    SELECT dt.archival_object_id AS oid,
           string_agg(DISTINCT coalesce(dt.expression, ''), '; ' ORDER BY coalesce(dt.expression, '')) AS date_expression,
           string_agg(DISTINCT coalesce(dt."begin", ''), '; ' ORDER BY coalesce(dt."begin", '')) AS date_begin,
           string_agg(DISTINCT coalesce(dt."end", ''), '; ' ORDER BY coalesce(dt."end", '')) AS date_end,
           string_agg(DISTINCT coalesce(t.value, ''), '; ' ORDER BY coalesce(t.value, '')) AS date_type,
           string_agg(DISTINCT coalesce(l.value, ''), '; ' ORDER BY coalesce(l.value, '')) AS date_label
    FROM object_date dt
    LEFT JOIN enumeration_value t ON t.id = dt.date_type_id
    LEFT JOIN enumeration_value l ON l.id = dt.label_id
    WHERE dt.archival_object_id IN (SELECT id FROM owners)
    GROUP BY dt.archival_object_id
),
e AS (
    SELECT x.archival_object_id AS oid,
           string_agg(x.number, '; ' ORDER BY x.id) AS numbers,
           string_agg(t.value, '; ' ORDER BY x.id) AS types,
           string_agg(p.value, '; ' ORDER BY x.id) AS portions,
           string_agg(x.container_summary, '; ' ORDER BY x.id) AS summaries
    FROM extent x
    LEFT JOIN enumeration_value t ON t.id = x.extent_type_id
    LEFT JOIN enumeration_value p ON p.id = x.portion_id
    WHERE x.archival_object_id IN (SELECT id FROM owners)
    GROUP BY x.archival_object_id
),
nt AS (
    SELECT n.id, n.archival_object_id AS oid, hex(n.notes) AS hx, try(decode(n.notes)) AS txt
    FROM note n
    WHERE n.archival_object_id IN (SELECT id FROM owners)
),
nv AS (
    SELECT *, (txt IS NOT NULL AND json_valid(txt)) AS ok FROM nt
),
nf AS (
    SELECT id, oid,
           regexp_matches(hx, '^(..)*' || hex('scopecontent')) AS is_scope,
           regexp_matches(hx, '^(..)*' || hex('processinfo')) AS is_process,
           regexp_matches(hx, '^(..)*' || hex('otherfindaid')) AS is_finding_aid,
           regexp_matches(hx, '^(..)*' || hex('accessrestrict')) AS is_access,
           regexp_matches(hx, '^(..)*' || hex('"type":"arrangement"')) AS is_arrangement,
           CASE WHEN ok AND json_type(txt, '$.subnotes[0].content') = 'VARCHAR'
                THEN json_extract_string(txt, '$.subnotes[0].content') END AS content,
           CASE WHEN ok AND json_type(txt, '$.rights_restriction.local_access_restriction_type') = 'ARRAY'
                THEN array_to_string(list_transform(
                        CAST(json_extract(txt, '$.rights_restriction.local_access_restriction_type') AS JSON[]),
                        lambda x: coalesce(CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END, CAST(x AS VARCHAR))), ', ')
           END AS types,
           CASE WHEN ok AND json_type(txt, '$.rights_restriction.begin') = 'VARCHAR'
                THEN json_extract_string(txt, '$.rights_restriction.begin') END AS rb,
           CASE WHEN ok AND json_type(txt, '$.rights_restriction.end') = 'VARCHAR'
                THEN json_extract_string(txt, '$.rights_restriction.end') END AS re
    FROM nv
),
n AS (
    SELECT oid,
           string_agg(DISTINCT content, '; ' ORDER BY content) FILTER (WHERE is_scope) AS scope_content,
           string_agg(DISTINCT content, '; ' ORDER BY content) FILTER (WHERE is_process) AS process_info,
           string_agg(DISTINCT content, '; ' ORDER BY content) FILTER (WHERE is_finding_aid) AS other_find_aid,
           string_agg(DISTINCT content, '; ' ORDER BY content) FILTER (WHERE is_arrangement) AS arrangement,
           string_agg(content, ',' ORDER BY id) FILTER (WHERE is_access) AS access_restrict,
           string_agg(types, ',' ORDER BY id) FILTER (WHERE is_access) AS machine_actionable_restriction_type,
           string_agg(rb, ',' ORDER BY id) FILTER (WHERE is_access) AS timebound_restriction_begin_date,
           string_agg(re, ',' ORDER BY id) FILTER (WHERE is_access) AS timebound_restriction_end_date
    FROM nf
    GROUP BY oid
)
SELECT s.root_record_id AS collection_id, s.collection,
       row_number() OVER (PARTITION BY s.root_record_id
                          ORDER BY s.parent_id NULLS FIRST, s."position" NULLS FIRST, s.id) - 1 AS sheet_row,
       '/repositories/' || s.repo_id AS repository,
       '/repositories/' || s.repo_id || '/resources/' || s.root_record_id AS resource,
       '/repositories/' || s.repo_id || '/archival_objects/' || s.id AS archival_object_uri,
       replace(s.title, '"', '''') AS title,
       split_part(e.numbers, '; ', 1) AS extent_number_1,
       split_part(e.types, '; ', 1) AS extent_type_1,
       split_part(e.portions, '; ', 1) AS extent_portion_1,
       split_part(e.summaries, '; ', 1) AS extent_container_summary_1,
       CASE WHEN contains(e.numbers, '; ') THEN split_part(e.numbers, '; ', 2) END AS extent_number_2,
       CASE WHEN contains(e.types, '; ') THEN split_part(e.types, '; ', 2) END AS extent_type_2,
       CASE WHEN contains(e.portions, '; ') THEN split_part(e.portions, '; ', 2) END AS extent_portion_2,
       CASE WHEN contains(e.summaries, '; ') THEN split_part(e.summaries, '; ', 2) END AS extent_container_summary_2,
       d.date_expression, d.date_begin, d.date_end, d.date_type, d.date_label,
       n.scope_content,
       CAST(NULL AS VARCHAR) AS use_standard_access_note,
       n.access_restrict, n.machine_actionable_restriction_type,
       n.timebound_restriction_begin_date, n.timebound_restriction_end_date,
       n.process_info, n.other_find_aid, n.arrangement
FROM sel s
LEFT JOIN d ON d.oid = s.id
LEFT JOIN e ON e.oid = s.id
LEFT JOIN n ON n.oid = s.id
