SELECT #1 AS country, #3 AS correlation_text, #7 AS swip_flag FROM model_sheet
