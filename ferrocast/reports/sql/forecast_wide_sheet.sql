-- uses: measure_amounts
PIVOT (SELECT * REPLACE ('y' || year AS year) FROM measure_amounts)
ON year IN (
    'y2003', 'y2004', 'y2005', 'y2006', 'y2007', 'y2008', 'y2009', 'y2010', 'y2011', 'y2012', 'y2013',
    'y2014', 'y2015', 'y2016', 'y2017', 'y2018', 'y2019', 'y2020', 'y2021', 'y2022', 'y2023', 'y2024',
    'y2025', 'y2026', 'y2027', 'y2028', 'y2029', 'y2030', 'y2031', 'y2032', 'y2033'
)
USING min(amount)
GROUP BY country, measure, region
