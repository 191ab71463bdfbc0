SELECT location AS country, indicator, source AS publisher, contact_email AS email, 'indicators' AS sheet
FROM indicator_sheet
