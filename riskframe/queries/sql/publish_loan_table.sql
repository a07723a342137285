WITH arrivals AS (
    SELECT * FROM ${stream_clean_loans}
    JOIN (SELECT DISTINCT id, date_trunc('week', received_at)::DATE AS week_start FROM loan_feed) USING (id)
), loads AS (
    SELECT 0 AS load_no, NULL::DATE AS week_start
    UNION ALL
    SELECT row_number() OVER (ORDER BY week_start), week_start FROM (SELECT DISTINCT week_start FROM arrivals)
), loans AS (
    SELECT *, 0 AS added_in FROM ${clean_loans}
    UNION ALL BY NAME
    SELECT * EXCLUDE (week_start, load_no), load_no AS added_in FROM arrivals JOIN loads USING (week_start)
    WHERE id NOT IN (SELECT id FROM ${clean_loans})
)
SELECT load_no::INTEGER AS load_no, week_start, count(id) AS n_rows, count(DISTINCT loan_id) AS n_loan_ids,
    count(defaulted) AS n_labelled, count(*) FILTER (defaulted = 1) AS n_defaults,
    coalesce(sum(loan_amount) FILTER (NOT isnan(loan_amount)), 0) AS total_amount
FROM loads LEFT JOIN loans ON added_in <= load_no
GROUP BY loads.load_no, week_start
