WITH scored AS (SELECT model AS key, label, score FROM holdout_scores)
SELECT key AS model, positives AS n_defaulted, negatives AS n_performing, auc FROM ${parts/auc}
