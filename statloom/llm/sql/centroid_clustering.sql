WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id) NULLS LAST, embedding) - 1 AS place, vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids(step, cluster, centre) AS (
    SELECT 0, place, point FROM vectors WHERE place < 40
    UNION ALL
    SELECT step + 1, cluster, coalesce(moved, centre)
    FROM centroids LEFT JOIN (
        SELECT cluster, list(mean ORDER BY axis) AS moved
        FROM (
            SELECT cluster, axis, floor(sum(point[axis]) / count(*))::BIGINT AS mean
            FROM (
                SELECT point, first(cluster ORDER BY
                    list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i]))), cluster) AS cluster
                FROM vectors, centroids GROUP BY place, point
            ), range(1, 65) axes(axis)
            GROUP BY cluster, axis
        )
        GROUP BY cluster
    ) USING (cluster)
    WHERE step < 5
), assigned AS (
    SELECT vec_id, cluster::INT AS cluster, centre,
           list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i])))::BIGINT AS distance
    FROM vectors, centroids WHERE step = 5
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned
