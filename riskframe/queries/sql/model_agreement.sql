WITH decided AS (SELECT * FROM ${predict_class} WHERE score IS NOT NULL),
scored AS (SELECT a.*, b AS other, [a.model, b.model] AS key FROM decided a JOIN decided b ON a.id = b.id),
aucs AS ${parts/auc}
SELECT
    model AS model_a,
    other.model AS model_b,
    count(*) AS n_shared,
    count(*) FILTER (prediction <> other.prediction) AS n_disagree,
    count(*) FILTER (is_correct AND NOT other.is_correct) AS n_only_a_right,
    count(*) FILTER (other.is_correct AND NOT is_correct) AS n_only_b_right,
    first(of_a.auc) AS auc_a,
    first(of_b.auc) AS auc_b,
    nullif(corr(score, other.score), 'NaN') AS score_correlation
FROM scored
JOIN aucs of_a ON of_a.key = scored.key
JOIN aucs of_b ON of_b.key = list_reverse(scored.key)
WHERE model < other.model
GROUP BY ALL
