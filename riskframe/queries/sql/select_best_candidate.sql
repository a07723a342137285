WITH scored AS (SELECT *, (family, candidate_no, fold) AS key FROM fold_scores),
folds AS (SELECT DISTINCT key, family, candidate_no, count(DISTINCT fold) OVER (PARTITION BY family) AS n FROM scored),
candidates AS (
    SELECT
        family, candidate_no, CAST(count(auc) AS INTEGER) AS n_folds,
        CASE WHEN count(auc) = n THEN avg(auc) END AS mean_auc,
        CASE WHEN count(auc) = n THEN stddev_pop(auc) END AS std_auc,
        max(mean_auc) OVER (PARTITION BY family) - mean_auc <= 1e-12 AS is_top
    FROM folds LEFT JOIN ${parts/auc} USING (key)
    GROUP BY family, candidate_no, n
)
SELECT
    * EXCLUDE (is_top),
    coalesce(candidate_no = min(candidate_no) FILTER (is_top) OVER (PARTITION BY family), false) AS is_best
FROM candidates
