SELECT
    model,
    CAST(scored_at AS DATE) AS scored_on,
    count(*) - count(score) AS n_unscored,
    count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (label = 1 AND score > 0.5) AS tp,
    avg(score) AS mean_score
FROM holdout_scores
GROUP BY ALL
