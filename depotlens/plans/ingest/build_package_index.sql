-- uses: listed_packages, listed_distributions
SELECT module, module_version, distribution, d.version, d.release, author, author_name
FROM listed_packages JOIN listed_distributions d USING (distribution)
QUALIFY row_number() OVER (PARTITION BY module ORDER BY line_id DESC) = 1
