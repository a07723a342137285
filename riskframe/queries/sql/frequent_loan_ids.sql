SELECT loan_id, count(*) AS n_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM loan_applications
WHERE loan_id IS NOT NULL
GROUP BY loan_id
QUALIFY 1000 * n_estimate >= n_total
