SELECT * EXCLUDE (is_new), CASE
    WHEN NOT is_new THEN 'kept'
    WHEN bool_and(is_new) OVER (PARTITION BY loan_id) THEN 'inserted'
    ELSE 'replaced'
END AS merge_action
FROM (SELECT *, false AS is_new FROM ${clean_loans} UNION ALL SELECT *, true FROM ${stream_clean_loans})
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY id, is_new) = 1
