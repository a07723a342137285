-- Reads the column `spelling` of the enclosing query.
SELECT CASE
    WHEN regexp_matches(lower(spelling), 'chelor|bach') THEN 'Bachelor''s'
    WHEN regexp_matches(lower(spelling), 'mast') THEN 'Master''s'
    WHEN regexp_matches(lower(spelling), 'high|scool') THEN 'High School'
    ELSE ${parts/title_cased}
END
