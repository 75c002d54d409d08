SELECT * FROM model_rows
