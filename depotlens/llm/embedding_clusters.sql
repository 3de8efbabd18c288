WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids(iteration, cluster, centre) AS (
    (SELECT 0, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS place, point
     FROM vectors QUALIFY place < 8)
    UNION ALL
    SELECT iteration + 1, cluster, coalesce(mean, centre)
    FROM centroids LEFT JOIN (
        SELECT cluster, list((total - (total % size + size) % size) // size ORDER BY place) AS mean
        FROM (
            SELECT cluster, place, sum(point[place])::BIGINT AS total, count(*) AS size
            FROM (
                SELECT any_value(point) AS point, min_by(cluster, (
                    list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centre)]),
                    cluster)) AS cluster
                FROM vectors, centroids GROUP BY vec_id
            ), range(1, 65) places(place)
            GROUP BY cluster, place
        ) GROUP BY cluster
    ) USING (cluster)
    WHERE iteration < 10
), assigned AS (
    SELECT vec_id, cluster, centre, list_sum(
        [(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centre)])::BIGINT AS distance
    FROM vectors, centroids WHERE iteration = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned
