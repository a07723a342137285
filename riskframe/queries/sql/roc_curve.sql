SELECT DISTINCT
    model, score AS threshold, tp, fp,
    tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr, tp / (tp + fp) AS "precision"
FROM ${parts/scores_with_counts}
