SELECT model, score AS threshold, tp, fp, positives - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM ${parts/scores_with_counts}
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, score DESC) = 1
