WITH binned AS (
    SELECT *, CAST(least(floor(10 * score), 9) AS INTEGER) AS score_bin FROM holdout_scores WHERE score IS NOT NULL
)
SELECT
    model, score_bin, count(id) AS n_loans, count(*) FILTER (label = 1) AS n_defaults,
    avg(score) AS mean_score, avg(label) AS default_rate
FROM (SELECT DISTINCT model, CAST(unnest(range(10)) AS INTEGER) AS score_bin FROM binned)
LEFT JOIN binned USING (model, score_bin)
GROUP BY ALL
