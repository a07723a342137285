WITH scored AS (SELECT feature AS key, label, value AS score FROM ${parts/feature_cells})
SELECT
    column_name AS feature, auc, greatest(points, all_points - points) / all_points AS strength,
    CAST(row_number() OVER (ORDER BY strength DESC NULLS LAST, column_name) AS INTEGER) AS strength_rank
FROM ${parts/loan_columns} LEFT JOIN ${parts/auc} ON key = column_name
WHERE column_name NOT IN ('id', 'loan_id', 'defaulted')
