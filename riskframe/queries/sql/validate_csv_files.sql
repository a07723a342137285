SELECT
    file_name,
    header = (SELECT string_agg(column_name, ',' ORDER BY ordinal) FROM ${parts/loan_columns}) AS header_ok,
    count(*) FILTER (verdict = 'sound') AS n_sound,
    count(*) FILTER (verdict = 'blank') AS n_blank,
    count(*) FILTER (verdict = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
    min(line_no) FILTER (verdict LIKE 'bad%') AS first_bad_line,
    count(*) FILTER (verdict LIKE 'bad%') = 0
        AND header = (SELECT string_agg(column_name, ',' ORDER BY ordinal) FROM ${parts/loan_columns}) AS readable
FROM (SELECT file_name, line AS header FROM loan_csv_lines WHERE line_no = 1)
LEFT JOIN ${parts/csv_verdicts} USING (file_name)
GROUP BY file_name, header
