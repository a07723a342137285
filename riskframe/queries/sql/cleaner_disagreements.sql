SELECT
    id,
    s.months_employed AS months_standard,
    p.months_employed AS months_in_place,
    s.education AS education_standard,
    p.education AS education_in_place,
    s.months_employed IS DISTINCT FROM p.months_employed AS months_differ,
    s.education IS DISTINCT FROM p.education AS education_differs
FROM ${clean_loans} s JOIN ${preview_in_place_cleaning} p USING (id)
WHERE months_differ OR education_differs
