-- uses: indexed, release_history, range_clauses, version_orders
WITH RECURSIVE known AS (
    SELECT release, bool_or(is_indexed) AS is_indexed, max(valid_from) AS released
    FROM (
        SELECT release, false AS is_indexed, valid_from FROM release_history
        UNION ALL SELECT release, true, NULL FROM indexed
    ) GROUP BY release
), needs AS (
    SELECT DISTINCT release, module, coalesce(version, '') AS version_range
    FROM src_meta_dependency SEMI JOIN known USING (release) WHERE module IS NOT NULL
), limits AS (
    SELECT version_range, comparison, place AS bound
    FROM range_clauses LEFT JOIN version_orders USING (version)
    QUALIFY bool_and(place IS NOT NULL) OVER (PARTITION BY version_range)
), offers AS (
    SELECT module, version_range, release, is_indexed, released
    FROM (SELECT DISTINCT module, version_range FROM needs)
    JOIN src_provides USING (module) JOIN known USING (release)
    LEFT JOIN version_orders USING (version) LEFT JOIN limits USING (version_range)
    GROUP BY module, version_range, release, is_indexed, released, version
    HAVING bool_and(CASE comparison
        WHEN '>' THEN place > bound WHEN '<' THEN place < bound WHEN '<=' THEN place <= bound
        WHEN '==' THEN place = bound WHEN '!=' THEN place <> bound ELSE place >= bound
    END) IS NOT false
), uncovered AS MATERIALIZED (
    SELECT release, module, pulls_in
    FROM needs LEFT JOIN (
        SELECT module, version_range, bool_or(is_indexed) AS covered,
               max_by(release, (released, release)) FILTER (released IS NOT NULL) AS pulls_in
        FROM offers GROUP BY module, version_range
    ) USING (module, version_range)
    WHERE covered IS NOT true
), steps AS (
    SELECT 0::BIGINT AS distance, list(release) AS reached, list(release) AS seen
    FROM known WHERE is_indexed
    UNION ALL
    SELECT distance + 1, list(pulls_in), any_value(seen) || list(pulls_in)
    FROM steps JOIN (
        SELECT DISTINCT distance, pulls_in
        FROM (SELECT distance, unnest(reached) AS release FROM steps) JOIN uncovered USING (release)
        WHERE pulls_in NOT IN (SELECT unnest(seen) FROM steps)
    ) USING (distance)
    GROUP BY distance
), kept AS (
    SELECT unnest(reached) AS release, distance FROM steps
)
SELECT release, distance IS NOT NULL AS keep, distance,
    (SELECT count(DISTINCT u.release) FROM uncovered u SEMI JOIN kept k ON u.release = k.release
     WHERE u.pulls_in = known.release AND u.release <> u.pulls_in) AS needed_by,
    (SELECT count(DISTINCT module) FROM uncovered u ANTI JOIN core_modules USING (module)
     WHERE u.release = known.release AND pulls_in IS NULL) AS unmet
FROM known LEFT JOIN kept USING (release)
