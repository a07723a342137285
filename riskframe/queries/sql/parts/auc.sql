-- The AUC per `key` of the enclosing query's table `scored`, by the Mann-Whitney rank sum.
WITH ranked AS (
    SELECT
        key,
        label,
        2 * rank() OVER (PARTITION BY key ORDER BY score) + count(*) OVER (PARTITION BY key, score) - 1 AS twice_rank
    FROM scored
    WHERE score IS NOT NULL
)
SELECT
    key,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    sum(twice_rank * label) - positives * (positives + 1) AS points,
    nullif(2 * positives * negatives, 0) AS all_points,
    points / all_points AS auc
FROM ranked
GROUP BY key
