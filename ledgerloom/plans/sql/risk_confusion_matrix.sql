-- Companies by Altman risk level and cluster risk.
-- uses: altman_health_score, cluster_risk
SELECT actual, predicted, (
           SELECT count(*) FROM altman_health_score JOIN cluster_risk USING (symbol)
           WHERE risk_level = actual AND prediction = predicted
       ) AS companies
FROM (
    SELECT actual, unnest(['Low', 'Moderate', 'High']) AS predicted
    FROM unnest(['Low', 'Moderate', 'High']) AS levels(actual)
)
