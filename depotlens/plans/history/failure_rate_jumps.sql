-- uses: well_tested_versions
SELECT distribution, version, lag(version) OVER w AS previous_version, fail / reports AS fail_rate,
       lag(fail / reports) OVER w AS previous_fail_rate
FROM well_tested_versions
WINDOW w AS (PARTITION BY distribution ORDER BY time, version)
QUALIFY (5 * fail - reports) * lag(reports) OVER w >= 5 * reports * lag(fail) OVER w
