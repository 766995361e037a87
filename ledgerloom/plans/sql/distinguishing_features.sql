-- The five features that set each cluster most apart.
-- uses: stored_cluster_members
WITH cells AS (
    SELECT * FROM stored_cluster_members UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, cluster))))
), means AS (
    SELECT cluster, feature, avg(value) AS cluster_mean,
           (SELECT avg(value) FROM cells WHERE feature = own.feature AND cluster <> own.cluster) AS others_mean
    FROM cells AS own GROUP BY cluster, feature
)
SELECT cluster,
       (row_number() OVER (PARTITION BY cluster ORDER BY abs(cluster_mean - others_mean) DESC, feature))::INTEGER
           AS rank,
       feature, cluster_mean, others_mean
FROM means
QUALIFY rank <= 5
