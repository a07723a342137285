-- Reads the column `spelling` of the enclosing query.
SELECT CASE
    WHEN regexp_matches(lower(spelling), 'chelor|^bach.*lor', 's') THEN 'Bachelor''s'
    WHEN regexp_matches(lower(spelling), '^m.*ster|^mastor', 's') THEN 'Master''s'
    WHEN regexp_matches(lower(spelling), '^h.*gh school|^high scool|^hig school', 's') THEN 'High School'
    ELSE spelling
END
