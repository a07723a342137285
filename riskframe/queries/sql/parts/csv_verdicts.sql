SELECT *, CASE
    WHEN line = '' THEN 'blank'
    WHEN fields IS NULL THEN 'bad_shape'
    WHEN regexp_full_match(fields[1], '[+-]?\d+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
        AND fields[19] IN ('0', '1')
        AND list_bool_and([regexp_full_match(f, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?') FOR f IN fields[3:11]])
    THEN 'sound'
    ELSE 'bad_value'
END AS verdict
FROM ${parts/csv_fields}
