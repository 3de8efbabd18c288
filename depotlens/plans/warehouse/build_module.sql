SELECT mod_name AS module, mod_vers AS version, dist_name AS distribution
FROM src_mods JOIN src_dists USING (dist_id)
