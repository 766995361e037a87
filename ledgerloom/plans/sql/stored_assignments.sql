-- Each symbol's first stored cluster.
SELECT symbol, cluster FROM cluster_labels QUALIFY line_no = min(line_no) OVER (PARTITION BY symbol)
