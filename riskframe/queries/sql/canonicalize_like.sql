SELECT id, ${parts/degree_by_pattern} AS education FROM ${parts/category_cells} WHERE column_name = 'education'
