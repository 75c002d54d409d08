SELECT column_name, value, frequency, category_index FROM cat_index
