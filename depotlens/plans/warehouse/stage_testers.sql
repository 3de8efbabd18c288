SELECT dist || ' ' || version AS dist_version, pass, fail, na, "unknown" FROM src_testers
