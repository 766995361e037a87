-- The text that describes each stored cluster.
-- uses: cluster_statistics, distinguishing_features
SELECT cluster,
       printf(E'Cluster %d (%d companies)\nMost distinguishing features:\n', cluster, companies)
       || string_agg(printf('  - %s: %.4f', feature, cluster_mean), E'\n' ORDER BY rank) AS report
FROM cluster_statistics JOIN distinguishing_features USING (cluster)
GROUP BY cluster, companies
