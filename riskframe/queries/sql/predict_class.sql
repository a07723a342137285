SELECT
    model, id, label, score, CAST(score > 0.5 AS INTEGER) AS prediction,
    ['Performing Loan', 'Defaulted Loan'][prediction + 1] AS class_name, prediction = label AS is_correct
FROM holdout_scores
