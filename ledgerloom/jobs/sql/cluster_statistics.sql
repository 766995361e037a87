-- The size and feature means of each stored cluster.
-- uses: stored_cluster_members
SELECT cluster, count(*) AS companies, avg(COLUMNS(* EXCLUDE (symbol, cluster))) AS '\0'
FROM stored_cluster_members GROUP BY cluster
