-- uses: build_requires
SELECT * FROM build_requires ORDER BY distribution, phase NULLS FIRST, module NULLS FIRST
