SELECT
    CAST(submitted_at AS DATE) AS submitted_on,
    count(*) AS n_deliveries,
    count(DISTINCT id) AS n_submissions,
    count(DISTINCT id) FILTER (received_at > submitted_at + INTERVAL 1 HOUR) AS n_late,
    count(DISTINCT id) FILTER (age + income + loan_amount + credit_score IS NULL) AS n_missing_critical,
    count(DISTINCT id) FILTER (credit_score NOT BETWEEN 300 AND 850) AS n_out_of_range,
    count(DISTINCT id) FILTER (loan_id IS NULL) AS n_no_loan_id
FROM loan_feed
GROUP BY ALL
