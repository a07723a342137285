SELECT id, ${parts/degree_by_substring} AS education FROM ${parts/category_cells} WHERE column_name = 'education'
