-- The first two entries of each joined extent list, split on '; '.
WITH e AS (
    SELECT x.archival_object_id,
           string_agg(x.number, '; ' ORDER BY x.id) AS numbers,
           string_agg(t.value, '; ' ORDER BY x.id) AS types,
           string_agg(p.value, '; ' ORDER BY x.id) AS portions,
           string_agg(x.container_summary, '; ' ORDER BY x.id) AS summaries
    FROM extent x
    LEFT JOIN enumeration_value t ON t.id = x.extent_type_id
    LEFT JOIN enumeration_value p ON p.id = x.portion_id
    WHERE x.archival_object_id IN (SELECT id FROM archival_object WHERE repo_id = 12)
    GROUP BY x.archival_object_id
)
SELECT archival_object_id,
       split_part(numbers, '; ', 1) AS extent_number_1,
       split_part(types, '; ', 1) AS extent_type_1,
       split_part(portions, '; ', 1) AS extent_portion_1,
       split_part(summaries, '; ', 1) AS extent_container_summary_1,
       CASE WHEN contains(numbers, '; ') THEN split_part(numbers, '; ', 2) END AS extent_number_2,
       CASE WHEN contains(types, '; ') THEN split_part(types, '; ', 2) END AS extent_type_2,
       CASE WHEN contains(portions, '; ') THEN split_part(portions, '; ', 2) END AS extent_portion_2,
       CASE WHEN contains(summaries, '; ') THEN split_part(summaries, '; ', 2) END AS extent_container_summary_2
FROM e
