-- Repository, collection and object URIs of every archival object.
SELECT id,
       '/repositories/' || repo_id AS repository,
       '/repositories/' || repo_id || '/resources/' || root_record_id AS resource,
       '/repositories/' || repo_id || '/archival_objects/' || id AS archival_object_uri
FROM archival_object
