-- Each scored row with the rows of either label that its model scores at least as high.
SELECT
    *,
    count(*) FILTER (label = 1) OVER (same_model ORDER BY score DESC) AS tp,
    count(*) FILTER (label = 0) OVER (same_model ORDER BY score DESC) AS fp,
    count(*) FILTER (label = 1) OVER same_model AS positives,
    count(*) FILTER (label = 0) OVER same_model AS negatives
FROM holdout_scores
WHERE score IS NOT NULL
WINDOW same_model AS (PARTITION BY model)
