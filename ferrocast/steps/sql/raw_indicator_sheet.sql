SELECT * FROM indicator_sheet
