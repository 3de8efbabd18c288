-- uses: build_requires, build_module
SELECT DISTINCT r.distribution, module, phase, r.version AS required, m.version AS offered,
       m.distribution AS provider
FROM build_requires r
JOIN (SELECT *, regexp_replace(version, '^v', '') AS bare FROM build_module) m USING (module)
WHERE CASE
    WHEN regexp_full_match(r.version || ' ' || bare, '\d+(\.\d+)? \d+(\.\d+)?')
    THEN r.version::DECIMAL(38, 18) > bare::DECIMAL(38, 18)
    WHEN regexp_full_match(r.version || ' ' || bare, '\d+(\.\d+){2,} \d+(\.\d+){2,}')
    THEN list_resize(string_split(r.version, '.')::HUGEINT[], 16, 0)
       > list_resize(string_split(bare, '.')::HUGEINT[], 16, 0) END
