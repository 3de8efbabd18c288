-- uses: build_units, runtime_closure
SELECT distribution, unit AS cycle, size, distribution IN (
    SELECT a.root
    FROM runtime_closure a JOIN runtime_closure b ON b.root = a.node AND b.node = a.root
    WHERE a.distance > 0) AS at_runtime
FROM build_units WHERE size > 1
