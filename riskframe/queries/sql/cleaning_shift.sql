SELECT
    column_name,
    n_values AS n_before,
    count(value) AS n_after,
    mean_value AS mean_before,
    avg(value) AS mean_after,
    stddev_value AS stddev_before,
    stddev_samp(value) AS stddev_after,
    (avg(value) - mean_value) / nullif(stddev_value, 0) AS mean_shift
FROM ${numeric_column_stats} LEFT JOIN ${parts/cleaned_number_cells} USING (column_name)
GROUP BY column_name, n_values, mean_value, stddev_value
