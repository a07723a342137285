WITH history AS (SELECT DISTINCT * FROM loan_feed)
SELECT column_name, number_value, text_value, n_values FROM ${parts/fill_statistics} WHERE statistic <> 'upper_median'
