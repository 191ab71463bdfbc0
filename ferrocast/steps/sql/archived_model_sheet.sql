SELECT * FROM model_sheet
