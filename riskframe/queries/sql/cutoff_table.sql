WITH offers AS (
    SELECT
        model, label, score, coalesce(if(isnan(loan_amount), 0, loan_amount), 0) AS amount, unnest(range(101)) AS pct
    FROM holdout_scores LEFT JOIN loan_applications USING (id)
    WHERE score IS NOT NULL
)
SELECT
    model,
    CAST(pct AS INTEGER) AS cutoff_pct,
    count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (NOT accepted) AS n_declined,
    count(*) FILTER (accepted AND label = 1) AS n_missed,
    count(*) FILTER (NOT accepted AND label = 1) AS n_caught,
    avg(label) FILTER (accepted) AS default_rate,
    coalesce(sum(amount) FILTER (accepted), 0) AS accepted_amount,
    coalesce(sum(amount) FILTER (accepted AND label = 1), 0) AS missed_amount
FROM (SELECT *, score <= CAST(pct AS DOUBLE) / 100 AS accepted FROM offers)
GROUP BY model, pct
