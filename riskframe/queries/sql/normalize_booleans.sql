SELECT id, CAST(lower(COLUMNS('^has_')) IS NOT DISTINCT FROM 'yes' AS INTEGER) FROM loan_applications
