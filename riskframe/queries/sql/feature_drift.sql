-- The history takes part as the rows with a null week.
WITH loans AS (
    SELECT *, NULL AS week_start FROM loan_applications
    UNION ALL BY NAME
    SELECT DISTINCT *, CAST(date_trunc('week', submitted_at) AS DATE) AS week_start FROM loan_feed
),
sorted AS (
    SELECT column_name, list(value ORDER BY value) AS vs FROM ${parts/number_cells} WHERE value IS NOT NULL GROUP BY ALL
),
deciles AS (SELECT column_name, [vs[(k * len(vs) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted),
binned AS (
    SELECT week_start, column_name, CASE
        WHEN value IS NULL OR isnan(value) THEN 'missing'
        ELSE CAST(coalesce(len([cut FOR cut IN cuts IF cut < value]), 0) AS VARCHAR)
    END AS bin
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, dti_ratio
    )) LEFT JOIN deciles USING (column_name)
    UNION ALL
    SELECT week_start, c.column_name, if(value IS NULL, 'missing', coalesce('=' || allowed_value, 'other'))
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        education, employment_type, marital_status, has_mortgage, has_dependents, loan_purpose, has_cosigner
    )) c LEFT JOIN allowed_values a ON a.column_name = c.column_name AND allowed_value = value
),
shares AS (
    SELECT *, CAST(sum(count(*)) OVER (PARTITION BY week_start, column_name) AS BIGINT) AS n, count(*) / n AS share
    FROM binned
    GROUP BY week_start, column_name, bin
),
terms AS (
    SELECT w.week_start, w.column_name, w.n, greatest(p.share, 0.0001) AS p, greatest(q.share, 0.0001) AS q
    FROM (SELECT DISTINCT week_start, column_name, n FROM shares WHERE week_start IS NOT NULL) w
    JOIN (SELECT DISTINCT column_name, bin FROM shares) b ON b.column_name = w.column_name
    LEFT JOIN shares p ON p.column_name = w.column_name AND p.bin = b.bin AND p.week_start = w.week_start
    LEFT JOIN shares q ON q.column_name = w.column_name AND q.bin = b.bin AND q.week_start IS NULL
)
SELECT week_start, column_name, n AS n_rows, sum((p - q) * ln(p / q)) AS psi FROM terms GROUP BY ALL
