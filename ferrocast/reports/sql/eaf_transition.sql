-- uses: stated_ratios
SELECT country, region, min(year) AS first_year, max(year) AS last_year, arg_min(ratio, year) AS first_ratio,
       arg_max(ratio, year) AS last_ratio, min(year) FILTER (lowest_from_here > 0.5) AS majority_year
FROM (SELECT *, min(ratio) OVER (PARTITION BY country ORDER BY year DESC) AS lowest_from_here FROM stated_ratios)
JOIN country_regions USING (country)
GROUP BY ALL
