-- uses: listed_packages
WITH authors AS (
    SELECT m.handle AS author, arg_max(m.name, line_id) AS author_name
    FROM (
        SELECT line_id, regexp_extract(
            line, '(?s)^[ \t]*([A-Z0-9-]+)[ \t]+(.*[^ \t])[ \t]*$', ['handle', 'name']) AS m
        FROM download_lines WHERE listing = 'authors')
    WHERE m.handle <> ''
    GROUP BY ALL
), kept AS (
    SELECT distribution, version, release, split_part(release, '/', 1) AS author
    FROM listed_packages
    QUALIFY row_number() OVER (
        PARTITION BY distribution
        ORDER BY if(regexp_full_match(version, '\d+(\.\d+)?'), version::DOUBLE, NULL)
                     DESC NULLS LAST,
                 version DESC NULLS LAST, release DESC) = 1
)
SELECT * FROM kept LEFT JOIN authors USING (author)
