WITH history AS (FROM loan_applications),
fills AS ${parts/fills},
filled AS (
    SELECT
        id,
        coalesce(months_employed, (SELECT upper_months_employed FROM fills)) AS months,
        coalesce(education, (SELECT education FROM fills)) AS spelling
    FROM loan_applications
)
SELECT c.* REPLACE (months AS months_employed, ${parts/degree_by_pattern} AS education)
FROM ${clean_loans} c JOIN filled USING (id)
