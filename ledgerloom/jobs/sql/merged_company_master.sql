-- The company master after merging the newest listing entries into it.
-- uses: listing_entries, last_master_entries
WITH fresh AS (
    SELECT *, true AS is_fresh
    FROM listing_entries JOIN (SELECT DISTINCT response_id, fetched_at FROM listing_responses) USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT symbol, name, exchange, category, price, crawled_date,
       CASE WHEN NOT is_fresh THEN 'kept' WHEN count(*) OVER (PARTITION BY symbol) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT * FROM fresh UNION ALL BY NAME SELECT *, false AS is_fresh FROM last_master_entries)
WHERE symbol <> ''
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY crawled_date DESC, is_fresh) = 1
