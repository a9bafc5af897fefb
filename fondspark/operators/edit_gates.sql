-- Field groups each edit row changes; blank means NULL or ''.
WITH g AS (
    SELECT source_file, row_no,
           coalesce(title, '') <> '' AS title_gate,
           coalesce(extent_number_1, '') <> '' AND coalesce(extent_type_1, '') <> '' AND coalesce(extent_portion_1, '') <> '' AS extent1_gate,
           coalesce(extent_number_2, '') <> '' AND coalesce(extent_type_2, '') <> '' AND coalesce(extent_portion_2, '') <> '' AS extent2_gate,
           coalesce(date_label, '') <> '' AND coalesce(date_type, '') <> '' AS date_gate,
           coalesce(scope_content, '') <> '' AS scope_gate,
           coalesce(arrangement, '') <> '' AS arrangement_gate,
           coalesce(process_info, '') <> '' AS process_gate,
           coalesce(other_find_aid, '') <> '' AS finding_aid_gate,
           CASE WHEN coalesce(use_standard_access_note, '') = 'Y' THEN 'standard'
                WHEN coalesce(access_restrict, '') <> '' THEN 'custom' ELSE 'none' END AS access_mode
    FROM edit_row
)
SELECT *, (title_gate OR extent1_gate OR extent2_gate OR date_gate OR scope_gate OR arrangement_gate
           OR process_gate OR finding_aid_gate OR access_mode <> 'none') AS any_gate
FROM g
