-- uses: export_verdicts
SELECT file_name, accepted, count(*) FILTER (line_no > 1) AS data_lines, count(*) FILTER (loads) AS loaded_lines,
       data_lines - loaded_lines AS quarantined_lines,
       if(accepted, min(line_no) FILTER (line_no > 1 AND NOT loads), 1) AS first_bad_line
FROM export_verdicts
GROUP BY file_name, accepted
