-- Moves between risk levels in consecutive years.
-- uses: yearly_altman_scores
SELECT *, companies / sum(companies) OVER (PARTITION BY year, from_level) AS share
FROM (
    SELECT later.year, coalesce(earlier.risk_level, 'Unknown') AS from_level,
           coalesce(later.risk_level, 'Unknown') AS to_level, count(*) AS companies
    FROM yearly_altman_scores AS earlier
    JOIN yearly_altman_scores AS later ON later.symbol = earlier.symbol AND later.year = earlier.year + 1
    GROUP BY ALL
)
