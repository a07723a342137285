WITH scored AS (
    SELECT model, column_name, segment, label, score, (model, column_name, segment) AS key
    FROM (SELECT * FROM holdout_scores JOIN ${clean_loans} USING (id) WHERE score IS NOT NULL)
    UNPIVOT INCLUDE NULLS (segment FOR column_name IN (education, employment_type, marital_status, loan_purpose))
)
SELECT
    model, column_name, segment, count(*) AS n_loans, count(*) FILTER (label = 1) AS n_defaults,
    count(*) FILTER (score > 0.5) AS n_flagged,
    coalesce(avg(label) FILTER (score > 0.5), 0) AS "precision",
    coalesce(avg(CAST(score > 0.5 AS INTEGER)) FILTER (label = 1), 0) AS recall,
    auc
FROM scored JOIN ${parts/auc} a ON a.key IS NOT DISTINCT FROM scored.key
GROUP BY model, column_name, segment, auc
