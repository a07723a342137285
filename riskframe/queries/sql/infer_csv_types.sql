WITH filled AS (
    SELECT * FROM (SELECT file_name, unnest(fields) AS text, unnest(range(1, 20)) AS ordinal FROM ${parts/csv_fields})
    WHERE text <> ''
)
SELECT file_name, column_name, count(text) AS n_filled, CASE
    WHEN count(text) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL) THEN 'whole'
    WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'decimal'
    ELSE 'text'
END AS inferred_type
FROM (SELECT file_name, unnest(range(1, 20)) AS ordinal FROM loan_csv_lines WHERE line_no = 1)
JOIN ${parts/loan_columns} USING (ordinal)
LEFT JOIN filled USING (file_name, ordinal)
GROUP BY file_name, column_name
