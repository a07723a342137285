SELECT
    column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM ${parts/numeric_columns} LEFT JOIN ${parts/number_cells} USING (column_name)
GROUP BY column_name
