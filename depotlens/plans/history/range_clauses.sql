-- Each declared range, split at its commas into a comparison and a version.
SELECT version_range, regexp_extract(clause, '^ *([<>=!]=|[<>]?)', 1) AS comparison,
       trim(regexp_replace(clause, '^ *([<>=!]=|[<>]?)', ''), ' ') AS version
FROM (
    SELECT version_range, unnest(string_split(version_range, ',')) AS clause
    FROM (SELECT DISTINCT coalesce(version, '') AS version_range FROM src_meta_dependency)
)
