-- Each distinct label under both mappings.
-- uses: classified_lines
SELECT label, lines, companies, level AS keyword_metric, metric AS exact_metric,
       CASE WHEN level = metric THEN 'agree'
            WHEN level <> metric THEN 'conflict'
            WHEN level IS NOT NULL THEN 'keyword_only'
            WHEN metric IS NOT NULL THEN 'exact_only'
            ELSE 'unmapped' END AS status
FROM (
    SELECT coalesce(label, '') AS label, level, count(*) AS lines, count(DISTINCT symbol) AS companies
    FROM classified_lines GROUP BY 1, 2
)
LEFT JOIN metric_labels USING (label)
