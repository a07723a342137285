SELECT
    model,
    count(*) AS n_loans,
    avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss,
    avg((score - label) ** 2) AS brier,
    avg(tp / (tp + fp)) FILTER (label = 1) AS average_precision
FROM ${parts/scores_with_counts}
GROUP BY model
