-- Reads the column `spelling` of the enclosing query.
SELECT array_to_string([
    CASE WHEN regexp_matches(run, '\pL') THEN upper(run[1]) || run[2:] ELSE run END
    FOR run IN regexp_extract_all(lower(spelling), '\pL+|\PL+')
], '')
