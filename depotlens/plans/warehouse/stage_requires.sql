-- uses: indexed
SELECT distribution, module, m.version, phase, core
FROM src_meta_dependency m JOIN indexed USING (release)
