-- Vocabulary cells whose value is not in their vocabulary.
WITH cells AS (
    SELECT source_file, row_no, 'extent_type_1' AS "column", extent_type_1 AS value, 'extent_extent_type' AS voc FROM edit_row
    UNION ALL SELECT source_file, row_no, 'extent_type_2', extent_type_2, 'extent_extent_type' FROM edit_row
    UNION ALL SELECT source_file, row_no, 'extent_portion_1', extent_portion_1, 'extent_portion' FROM edit_row
    UNION ALL SELECT source_file, row_no, 'extent_portion_2', extent_portion_2, 'extent_portion' FROM edit_row
    UNION ALL SELECT source_file, row_no, 'date_type', date_type, 'date_type' FROM edit_row
    UNION ALL SELECT source_file, row_no, 'date_label', date_label, 'date_label' FROM edit_row
)
SELECT source_file, row_no, "column", value FROM cells c
WHERE coalesce(value, '') <> ''
  AND NOT EXISTS (SELECT 1 FROM enumeration_value e WHERE e.enumeration = c.voc AND e.value = c.value)
