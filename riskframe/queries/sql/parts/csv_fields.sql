-- Every line after a header, with its fields, still quoted, if it is well shaped.
SELECT file_name, line_no, line, CASE
    WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){19}')
    THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
END AS quoted, [CASE WHEN q[1] = '"' THEN replace(q[2:-2], '""', '"') ELSE q END FOR q IN quoted] AS fields
FROM loan_csv_lines
WHERE line_no > 1
