-- uses: indexed, stage_requires
WITH links AS MATERIALIZED (
    SELECT r.distribution AS src, i.distribution AS dst, coalesce(phase, '') AS phase
    FROM stage_requires r JOIN src_mods ON mod_name = module JOIN indexed i ON i.id = dist_id
)
SELECT src, dst, bool_or(phase = 'runtime') AS runtime, bool_or(phase = 'build') AS build,
       bool_or(phase = 'configure') AS configure
FROM links GROUP BY src, dst HAVING bool_and(src <> dst)
