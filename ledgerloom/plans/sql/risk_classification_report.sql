-- Precision, recall, F1 and accuracy of the cluster risk.
-- uses: risk_confusion_matrix
WITH counts AS (
    SELECT actual AS label, companies AS correct,
           (sum(companies) OVER (PARTITION BY actual))::BIGINT AS support,
           sum(companies) OVER (PARTITION BY predicted) AS chosen
    FROM risk_confusion_matrix
    QUALIFY actual = predicted AND support + chosen > 0
), classes AS (
    SELECT label, if(chosen = 0, 0, correct / chosen) AS precision, if(support = 0, 0, correct / support) AS recall,
           if(correct = 0, 0, 2 * precision * recall / (precision + recall)) AS f1, support
    FROM counts
)
SELECT *, (SELECT sum(correct) / sum(support) FROM counts) AS accuracy
FROM (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
           weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes
)
WHERE support IS NOT NULL
