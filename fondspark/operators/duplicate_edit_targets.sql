-- Records named by two or more update rows.
WITH u AS (
    SELECT * FROM edit_row
    WHERE NOT contains(source_file, 'create') AND contains(source_file, 'update') AND archival_object_uri IS NOT NULL
),
g AS (
    SELECT archival_object_uri AS uri, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
           min(struct_pack(f := source_file, r := row_no)) AS first
    FROM u GROUP BY archival_object_uri HAVING count(*) >= 2
)
SELECT g.uri, g.n_rows, g.n_files, g.first.f AS first_file, g.first.r AS first_row,
       g.uri IN (SELECT uri FROM record_json) AS found
FROM g
