-- The 20 healthiest companies of each industry.
-- uses: altman_health_score, last_master_entries
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY health_score DESC, symbol))::INTEGER AS rank,
       symbol, health_score, risk_level, count(*) OVER (PARTITION BY category) AS scored_companies
FROM (
    SELECT symbol, health_score, risk_level, coalesce(category, 'Unknown') AS category
    FROM altman_health_score LEFT JOIN last_master_entries USING (symbol)
    WHERE health_score IS NOT NULL
)
QUALIFY rank <= 20
