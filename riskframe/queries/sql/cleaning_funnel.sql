WITH stages(stage_no, stage, n_rows, n_defaults) AS (
    SELECT 0, 'input', count(*), count(*) FILTER (defaulted = 1) FROM loan_applications
    UNION ALL
    SELECT 1, 'complete', count(*), count(*) FILTER (defaulted = 1) FROM ${drop_critical_nulls}
    UNION ALL
    SELECT 2, 'in_range', count(*), count(*) FILTER (defaulted = 1) FROM ${drop_critical_nulls}
    WHERE credit_score BETWEEN 300 AND 850
    UNION ALL
    SELECT 3, 'deduplicated', count(*), count(*) FILTER (defaulted = 1) FROM ${clean_loans}
)
SELECT
    stage_no, stage, n_rows, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed,
    n_defaults, n_defaults / nullif(n_rows, 0) AS default_rate
FROM stages
