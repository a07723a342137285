SELECT id, ordinal - 3 AS position, coalesce(value, 'NaN') AS value, feature
FROM ${parts/feature_cells} JOIN ${parts/loan_columns} ON column_name = feature
