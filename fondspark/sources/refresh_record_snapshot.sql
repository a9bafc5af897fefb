-- One row per uri at its highest lock_version, flagged when the document is not a JSON object.
SELECT uri, lock_version, system_mtime, json,
       CASE WHEN json_valid(json) THEN json_type(json) = 'OBJECT' ELSE false END AS valid
FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY lock_version DESC) AS rn FROM record_json)
WHERE rn = 1
