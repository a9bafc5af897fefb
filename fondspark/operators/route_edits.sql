-- Mode of each sheet file from its name: 'create' wins over 'update', case-sensitive.
SELECT source_file, count(*) AS n_rows,
       CASE WHEN contains(source_file, 'create') THEN 'create'
            WHEN contains(source_file, 'update') THEN 'update' ELSE 'error' END AS mode
FROM edit_row GROUP BY source_file
