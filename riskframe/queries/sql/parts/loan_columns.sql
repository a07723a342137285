SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS ordinal FROM (DESCRIBE loan_applications)
