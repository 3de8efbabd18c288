-- uses: apply_meta, last_scans
SELECT m.*, seq AS applied_seq FROM apply_meta m LEFT JOIN last_scans USING (release)
