SELECT map(list(column_name), list(middle)) FROM (
    SELECT column_name, median(value) AS middle FROM ${parts/cleaned_number_cells} GROUP BY ALL
)
