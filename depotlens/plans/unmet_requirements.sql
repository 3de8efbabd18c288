-- uses: build_requires, build_module
SELECT * FROM build_requires
WHERE module IS NOT NULL
  AND module NOT IN (SELECT module FROM build_module UNION SELECT module FROM core_modules)
