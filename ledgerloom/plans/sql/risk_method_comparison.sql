-- The four risk ratings of each company.
-- uses: altman_health_score, batch_scores, risk_assessment, cluster_risk
SELECT * EXCLUDE (ratings),
       len([rating FOR rating IN ratings IF rating = 'High'])::INTEGER AS high_votes,
       list_unique(ratings) = 1 AS unanimous
FROM (
    SELECT symbol, altman.health_score AS serving_score, batch.health_score AS batch_score,
           altman.risk_level AS serving_risk, batch.risk_level AS batch_risk, overall_risk AS rule_risk,
           nullif(prediction, 'Unknown') AS segment_risk,
           [serving_risk, batch_risk, rule_risk, segment_risk] AS ratings
    FROM altman_health_score AS altman
    JOIN batch_scores AS batch USING (symbol)
    JOIN risk_assessment USING (symbol)
    JOIN cluster_risk USING (symbol)
)
