WITH ranked AS (
    SELECT
        *,
        10 * (row_number() OVER (same_model ORDER BY score DESC, id) - 1) // count(*) OVER same_model + 1 AS tenth,
        nullif(avg(label) OVER same_model, 0) AS overall_rate,
        nullif(sum(label) OVER same_model, 0) AS all_defaults
    FROM holdout_scores
    WHERE score IS NOT NULL
    WINDOW same_model AS (PARTITION BY model)
)
SELECT
    model, CAST(tenth AS INTEGER) AS decile, count(*) AS n_loans, count(*) FILTER (label = 1) AS n_defaults,
    min(score) AS min_score, max(score) AS max_score, avg(label) / overall_rate AS lift,
    sum(sum(label)) OVER (PARTITION BY model ORDER BY tenth) / all_defaults AS captured_share
FROM ranked
GROUP BY model, tenth, overall_rate, all_defaults
