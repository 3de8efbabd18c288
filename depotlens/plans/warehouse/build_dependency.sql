-- uses: resolve_requirements
SELECT distribution, dependency, phase, max(core) AS core FROM resolve_requirements GROUP BY ALL
