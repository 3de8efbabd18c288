SELECT dist_id AS id, dist_name AS distribution, dist_vers AS version, handle AS author,
       handle || '/' || dist_file AS release
FROM src_dists JOIN src_auths USING (auth_id)
