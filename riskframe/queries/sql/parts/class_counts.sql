-- Per model and class: c correct predictions, p predictions and s rows.
SELECT
    model, class, count(*) FILTER (label = class AND is_correct) AS c,
    count(*) FILTER (prediction = class) AS p, count(*) FILTER (label = class) AS s
FROM (SELECT *, unnest([0, 1]) AS class FROM ${predict_class} WHERE score IS NOT NULL)
GROUP BY model, class
