-- Each company with anomalies, and its most extreme one.
-- uses: anomalies
SELECT symbol,
       count(*) FILTER (reason IN ('market', 'both')) OVER company AS market_anomalies,
       count(*) FILTER (reason IN ('history', 'both')) OVER company AS history_anomalies,
       max(year) OVER company AS last_year,
       year AS worst_year, metric AS worst_metric, value AS worst_value,
       greatest(abs(market_score), abs(history_score)) AS worst_severity
FROM anomalies
WINDOW company AS (PARTITION BY symbol)
QUALIFY row_number() OVER (company ORDER BY worst_severity DESC, year DESC, metric DESC) = 1
