SELECT column_name, spelling, count(*) AS n_rows FROM ${parts/category_cells} WHERE spelling IS NOT NULL GROUP BY ALL
