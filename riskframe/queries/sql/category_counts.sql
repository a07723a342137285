SELECT
    *,
    n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, spelling) AS frequency_rank
FROM ${value_counts}
