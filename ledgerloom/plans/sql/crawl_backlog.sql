-- The addresses for which no fetch has returned a body.
-- uses: page_targets, last_master_entries
SELECT wanted.symbol, wanted.kind, url, count(DISTINCT page_id) AS attempts, max(fetched_at) AS last_attempt
FROM (
    SELECT symbol, unnest(['statement', 'overview', 'news']) AS kind,
           unnest([statement_url, overview_url, news_url]) AS url
    FROM page_targets SEMI JOIN last_master_entries USING (line_no)
) AS wanted
LEFT JOIN raw_pages USING (url)
GROUP BY ALL
HAVING count(nullif(body, '')) = 0
