-- uses: export_verdicts
SELECT file_name, fields[1] AS location, fields[2] AS indicator, fields[3] AS sector, fields[4] AS nace_code,
       fields[5] AS source, fields[6] AS contact_email,
       fields[7] AS y1995, fields[8] AS y1996, fields[9] AS y1997, fields[10] AS y1998, fields[11] AS y1999,
       fields[12] AS y2000, fields[13] AS y2001, fields[14] AS y2002, fields[15] AS y2003, fields[16] AS y2004,
       fields[17] AS y2005, fields[18] AS y2006, fields[19] AS y2007, fields[20] AS y2008, fields[21] AS y2009,
       fields[22] AS y2010, fields[23] AS y2011, fields[24] AS y2012, fields[25] AS y2013, fields[26] AS y2014,
       fields[27] AS y2015, fields[28] AS y2016, fields[29] AS y2017, fields[30] AS y2018, fields[31] AS y2019,
       fields[32] AS y2020, fields[33] AS y2021, fields[34] AS y2022, fields[35] AS y2023, fields[36] AS y2024,
       fields[37] AS y2025, fields[38] AS y2026, fields[39] AS y2027, fields[40] AS y2028, fields[41] AS y2029,
       fields[42] AS y2030, fields[43] AS y2031, fields[44] AS y2032, fields[45] AS y2033
FROM export_verdicts
WHERE loads AND starts_with(file_name, 'indicators_')
