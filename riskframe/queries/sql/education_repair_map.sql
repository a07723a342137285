SELECT
    spelling AS education,
    n_rows,
    ${parts/title_cased} AS title_cased,
    ${parts/degree_by_substring} AS by_substring,
    ${parts/degree_by_pattern} AS by_pattern
FROM ${value_counts}
WHERE column_name = 'education'
