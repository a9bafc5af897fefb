-- Rank of every object by parent (NULL first), position, id.
SELECT id, parent_id, "position",
       row_number() OVER (ORDER BY parent_id NULLS FIRST, "position" NULLS FIRST, id) - 1 AS rank
FROM archival_object
