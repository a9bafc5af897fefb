-- Objects per repository with zero, one or several children of each kind.
WITH counts AS (
    SELECT a.id, a.repo_id,
           (SELECT count(*) FROM object_date d WHERE d.archival_object_id = a.id) AS date,
           (SELECT count(*) FROM extent x WHERE x.archival_object_id = a.id) AS extent,
           (SELECT count(*) FROM note n WHERE n.archival_object_id = a.id) AS note,
           (SELECT count(*) FROM note n WHERE n.archival_object_id = a.id
                AND regexp_matches(hex(n.notes), '^(..)*' || hex('accessrestrict'))) AS access_note,
           (SELECT count(*) FROM object_instance i WHERE i.archival_object_id = a.id AND i.digital_object_id IS NOT NULL) AS do_link
    FROM archival_object a
),
long AS (UNPIVOT counts ON date, extent, note, access_note, do_link INTO NAME kind VALUE c)
SELECT repo_id, kind, CASE WHEN c = 0 THEN '0' WHEN c = 1 THEN '1' ELSE '2+' END AS bucket, count(*) AS n
FROM long GROUP BY ALL
