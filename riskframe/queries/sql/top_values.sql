SELECT column_name, spelling, n_rows FROM ${category_counts} WHERE frequency_rank = 1
